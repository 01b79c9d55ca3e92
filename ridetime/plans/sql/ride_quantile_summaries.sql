-- Weekly percentiles, from the rides themselves.
-- uses: dated_trips
SELECT trip, date_trunc('week', local_date)::date AS week_start,
    count(*) AS trips,
    quantile_disc(ride_minutes, 0.5) AS p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS p90_minutes,
    quantile_disc(ride_minutes, 0.99) AS p99_minutes
FROM dated_trips
GROUP BY ALL
