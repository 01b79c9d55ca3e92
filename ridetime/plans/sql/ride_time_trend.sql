-- Each date with the rides of its trailing week.
-- uses: dated_trips
SELECT d.trip, d.local_date,
    count(*) FILTER (t.local_date = d.local_date) AS trips,
    quantile_disc(ride_minutes, 0.5) FILTER (t.local_date = d.local_date) AS p50_minutes,
    count(*) AS week_trips,
    quantile_disc(ride_minutes, 0.5) AS week_p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS week_p90_minutes
FROM (SELECT DISTINCT trip, local_date FROM dated_trips) d
JOIN dated_trips t ON t.trip = d.trip AND d.local_date - t.local_date BETWEEN 0 AND 6
GROUP BY ALL
