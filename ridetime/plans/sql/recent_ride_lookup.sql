-- Each request held against every ride that had ended by then.
-- uses: gold_trips
SELECT request_id,
    count(*) FILTER (is_recent) AS recent_trips,
    avg(ride_minutes) FILTER (is_recent) AS recent_mean_minutes,
    max(arrived_at) AS last_arrived_at,
    arg_min(ride_minutes, (-epoch_us(arrived_at), ride_minutes)) AS last_ride_minutes
FROM (
    SELECT request_id, arrived_at, ride_minutes,
        epoch_us(asked_at) - epoch_us(arrived_at) < 3600000000 AS is_recent
    FROM (SELECT DISTINCT * FROM ride_requests) r
    LEFT JOIN gold_trips t ON t.trip = r.trip AND t.arrived_at <= r.asked_at
)
GROUP BY ALL
