-- Ride times at five levels.
-- uses: dated_trips
SELECT trip, day_type, hour_local, count(*) AS trips, avg(ride_minutes) AS mean_minutes,
    quantile_disc(ride_minutes, 0.5) AS p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS p90_minutes
FROM dated_trips
GROUP BY GROUPING SETS (
    (trip, day_type, hour_local), (trip, day_type), (trip, hour_local), (trip), ()
)
HAVING count(*) > 0
