-- Each trip, and each departure whose track last showed up nearer to the other zone, with its fate.
-- uses: gold_trips, zone_sightings, zone_distances, silver_positions
WITH stranded AS (
    SELECT s.zone || '_to_' || p.zone AS trip, s.line, s.direction, s.vehicle,
        s.position_at AS departed_at, max(p.position_at) AS last_seen_at, false AS is_trip
    FROM (
        SELECT *, epoch_us(position_at) // 1000000 AS second
        FROM zone_sightings
        WINDOW track AS (PARTITION BY line, direction, vehicle ORDER BY position_at)
        QUALIFY coalesce(lead(second) OVER track - second > 7200, true)
    ) s
    JOIN zone_distances p ON p.line IS NOT DISTINCT FROM s.line
        AND p.direction IS NOT DISTINCT FROM s.direction
        AND p.vehicle IS NOT DISTINCT FROM s.vehicle
    WHERE p.zone <> s.zone AND p.position_at >= s.position_at
        AND epoch_us(p.position_at) // 1000000 - s.second <= 7200
    GROUP BY 1, 2, 3, 4, 5
    HAVING arg_max(distance_m, p.position_at) < arg_min(distance_m, p.position_at)
), ends AS (
    FROM stranded
    UNION ALL
    SELECT trip, line, direction, vehicle, departed_at, arrived_at, true FROM gold_trips
), seen AS (
    SELECT e.*, epoch_us(p.position_at) AS us, distance_m,
        epoch_us(departed_at) AS first_us, epoch_us(last_seen_at) AS last_us,
        (p.line IS NOT DISTINCT FROM e.line) AND (p.direction IS NOT DISTINCT FROM e.direction)
            AS is_own
    FROM ends e
    LEFT JOIN zone_distances p ON p.vehicle = e.vehicle AND p.zone = split_part(trip, '_to_', 2)
        AND p.position_at BETWEEN departed_at AND departed_at + INTERVAL 3 HOUR
), evidence AS (
    SELECT trip, line, direction, vehicle, departed_at, last_seen_at, is_trip, first_us, last_us,
        count(DISTINCT us) FILTER (us <= last_us) > count(*) FILTER (is_own AND us <= last_us)
            AS was_elsewhere,
        min(us) FILTER (is_own AND us > first_us) - first_us <= 300e6 AS was_seen_leaving,
        last_us - max(us) FILTER (is_own AND us < last_us) <= 300e6 AS was_seen_entering,
        min(us) FILTER (us > last_us
            AND (us - last_us <= 300e6 OR us // 1000000 - first_us // 1000000 <= 7200)) AS next_us,
        min(us) FILTER (is_own AND us > last_us) AS own_next_us,
        arg_max(distance_m, us) FILTER (is_own AND us <= greatest(first_us, last_us - 300000000))
            - max(distance_m) FILTER (is_own AND us = last_us) AS gained_m
    FROM seen
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
)
SELECT trip, line, direction, vehicle, departed_at, last_seen_at,
    ((last_us // 1000000 - first_us // 1000000 + 3) // 6) / 10 AS minutes_seen,
    CASE
        WHEN is_trip AND was_seen_leaving AND was_seen_entering AND NOT was_elsewhere THEN 'arrived'
        WHEN is_trip THEN 'doubtful'
        WHEN vehicle IS NULL THEN 'unidentified'
        WHEN was_elsewhere OR next_us <> coalesce(own_next_us, first_us) OR EXISTS (
            FROM zone_sightings z
            WHERE z.vehicle = e.vehicle AND z.position_at > departed_at
                AND epoch_us(z.position_at) // 1000000 - first_us // 1000000 <= 7200
        ) THEN 'changed_sign'
        WHEN next_us IS NOT NULL THEN 'overran'
        WHEN NOT was_seen_leaving THEN 'unseen_start'
        WHEN gained_m <= 60 THEN 'stalled'
        ELSE 'cut_off'
    END AS outcome
FROM evidence e
