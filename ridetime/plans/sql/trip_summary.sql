-- Count and median per trip.
-- uses: gold_trips
SELECT trip, count(*) AS trips, quantile_disc(ride_minutes, 0.5) AS p50_minutes
FROM gold_trips
GROUP BY ALL
