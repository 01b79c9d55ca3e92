-- Each ride scored against the earlier dates of its bucket.
-- uses: dated_trips
WITH estimates AS (
    SELECT trip, day_type, hour_local, d.local_date,
        quantile_disc(ride_minutes, 0.5) AS p50, quantile_disc(ride_minutes, 0.9) AS p90
    FROM (SELECT DISTINCT trip, day_type, hour_local, local_date FROM dated_trips) d
    JOIN dated_trips h USING (trip, day_type, hour_local)
    WHERE h.local_date < d.local_date
    GROUP BY ALL
)
SELECT trip, local_date, count(*) AS trips, count(p50) AS scored,
    avg(abs(ride_minutes - p50)) AS mae_minutes,
    avg((ride_minutes <= p90)::int) AS p90_coverage
FROM dated_trips LEFT JOIN estimates USING (trip, day_type, hour_local, local_date)
GROUP BY ALL
