-- Lines ranked by their median.
-- uses: trip_summary
SELECT l.*, s.p50_minutes AS pooled_p50_minutes,
    rank() OVER (PARTITION BY l.trip ORDER BY l.p50_minutes)::int AS speed_rank
FROM (
    SELECT trip, line, count(*) AS trips,
        quantile_disc(ride_minutes, 0.5) AS p50_minutes,
        quantile_disc(ride_minutes, 0.9) AS p90_minutes
    FROM gold_trips
    GROUP BY ALL
) l
JOIN trip_summary s ON s.trip = l.trip
