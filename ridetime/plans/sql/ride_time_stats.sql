-- Ride times per bucket.
-- uses: dated_trips
SELECT trip, day_type, hour_local,
    count(*) AS trips,
    quantile_disc(ride_minutes, 0.5) AS p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS p90_minutes
FROM dated_trips
GROUP BY ALL
