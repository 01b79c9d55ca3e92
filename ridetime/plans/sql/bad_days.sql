-- The share of each date's rides that exceed the p90 of their bucket.
-- uses: ride_time_stats
SELECT *, slow_trips / trips AS slow_share, trips >= 10 AND 5 * slow_trips > trips AS is_bad
FROM (
    SELECT local_date, count(*) AS trips, count(*) FILTER (ride_minutes > p90_minutes) AS slow_trips
    FROM dated_trips JOIN ride_time_stats USING (trip, day_type, hour_local)
    GROUP BY ALL
)
