-- The departures that made no trip.
-- uses: departure_ends
SELECT * FROM departure_ends WHERE outcome NOT IN ('arrived', 'doubtful')
