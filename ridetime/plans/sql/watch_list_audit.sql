-- Each watched or polled route with its polls, positions and rides.
-- uses: polls, silver_positions, gold_trips
WITH sourced AS (
    SELECT s.source, p.* FROM silver_positions p JOIN raw_snapshots s USING (source_file)
), facts AS (
    SELECT source, line, direction, 'entry' AS fact FROM watched_routes
    UNION ALL SELECT source, line, direction, 'poll' FROM polls
    UNION ALL SELECT source, line, direction, 'position' FROM sourced
    UNION ALL SELECT source, t.line, t.direction, trip
    FROM gold_trips t JOIN sourced p ON p.position_at = t.departed_at
        AND (p.line, p.direction, p.vehicle) IS NOT DISTINCT FROM (t.line, t.direction, t.vehicle)
)
SELECT *,
    CASE
        WHEN NOT watched THEN 'unwatched'
        WHEN polls = 0 THEN 'never_polled'
        WHEN positions = 0 THEN 'no_positions'
        WHEN trips_to_park + trips_to_home = 0 THEN 'no_rides'
        ELSE 'ok'
    END AS status
FROM (
    SELECT source, line, direction,
        bool_or(fact = 'entry') AS watched,
        count(*) FILTER (fact = 'poll') AS polls,
        count(*) FILTER (fact = 'position') AS positions,
        count(*) FILTER (fact = 'home_to_park') AS trips_to_park,
        count(*) FILTER (fact = 'park_to_home') AS trips_to_home
    FROM facts
    GROUP BY ALL
)
