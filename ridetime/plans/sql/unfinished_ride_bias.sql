-- Published percentiles beside those of watched rides, and the Kaplan-Meier estimates.
-- uses: departure_ends
WITH followed AS (
    SELECT trip, minutes_seen, outcome = 'arrived' AS arrived
    FROM departure_ends
    WHERE outcome IN ('arrived', 'cut_off')
), hazards AS (
    SELECT t.trip, t.minutes_seen,
        avg((e.arrived AND e.minutes_seen = t.minutes_seen)::int) AS hazard
    FROM (SELECT DISTINCT trip, minutes_seen FROM followed) t
    JOIN followed e ON e.trip = t.trip AND e.minutes_seen >= t.minutes_seen
    GROUP BY ALL
), curve AS (
    SELECT trip, minutes_seen,
        product(1 - hazard) OVER (PARTITION BY trip ORDER BY minutes_seen) AS riding
    FROM hazards
)
SELECT trip,
    count(*) FILTER (outcome IN ('arrived', 'doubtful')) AS trips,
    count(*) FILTER (outcome = 'doubtful') AS doubtful,
    count(*) FILTER (outcome = 'cut_off') AS cut_off,
    quantile_disc(minutes_seen, 0.5) FILTER (outcome IN ('arrived', 'doubtful')) AS p50_minutes,
    quantile_disc(minutes_seen, 0.5) FILTER (outcome = 'arrived') AS watched_p50_minutes,
    min(minutes_seen) FILTER (riding < 0.5 + 1e-11) AS adjusted_p50_minutes,
    quantile_disc(minutes_seen, 0.9) FILTER (outcome IN ('arrived', 'doubtful')) AS p90_minutes,
    quantile_disc(minutes_seen, 0.9) FILTER (outcome = 'arrived') AS watched_p90_minutes,
    min(minutes_seen) FILTER (riding < 0.1 + 1e-11) AS adjusted_p90_minutes
FROM departure_ends LEFT JOIN curve USING (trip, minutes_seen)
GROUP BY trip
