-- The seconds that rides spend at each whole kilometre from their destination's rim.
-- uses: gold_trips, zone_distances
SELECT trip, km_left, count(*) AS rides,
    quantile_disc(seconds, 0.5) AS p50_s,
    quantile_disc(seconds, 0.9) AS p90_s
FROM (
    SELECT t.trip, t.line, t.direction, t.vehicle, t.departed_at,
        greatest(floor((distance_m - radius_m) / 1000), 0)::bigint AS km_left,
        sum(epoch_us(position_at) // 1000000 - epoch_us(prev_at) // 1000000)::bigint AS seconds
    FROM gold_trips t
    JOIN (
        SELECT *, lag(position_at) OVER track AS prev_at
        FROM zone_distances
        WINDOW track AS (PARTITION BY zone, line, direction, vehicle ORDER BY position_at)
    ) p ON p.line IS NOT DISTINCT FROM t.line
        AND p.direction IS NOT DISTINCT FROM t.direction
        AND p.vehicle IS NOT DISTINCT FROM t.vehicle
    WHERE ends_with(t.trip, p.zone) AND position_at > departed_at AND position_at <= arrived_at
    GROUP BY ALL
)
GROUP BY ALL
