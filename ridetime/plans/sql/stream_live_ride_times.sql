-- Ride times over sliding hours.
-- uses: gold_trips
SELECT to_timestamp((epoch_us(arrived_at) // 900000000 - back) * 900) AS window_start, trip,
    count(*) AS trips,
    quantile_disc(ride_minutes, 0.5) AS p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS p90_minutes
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM gold_trips)
GROUP BY ALL
