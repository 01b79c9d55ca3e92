-- Trips with the local date, day type and hour of their departure.
-- uses: gold_trips
SELECT *, departed_local::date AS local_date,
    if(isodow(departed_local) >= 6, 'weekend', 'weekday') AS day_type,
    hour(departed_local)::int AS hour_local
FROM gold_trips
