-- Each vehicle's spells on one line and direction.
-- uses: silver_positions
WITH timeline AS (
    SELECT * FROM silver_positions
    WHERE vehicle IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle, position_at ORDER BY line NULLS FIRST, direction NULLS FIRST
    )
),
marked AS (
    SELECT *,
        (line IS NOT DISTINCT FROM lag(line) OVER bus)
        AND (direction IS NOT DISTINCT FROM lag(direction) OVER bus)
        AND epoch_us(position_at) - epoch_us(lag(position_at) OVER bus) <= 1800000000 AS goes_on
    FROM timeline
    WINDOW bus AS (PARTITION BY vehicle ORDER BY position_at)
)
SELECT vehicle, line, direction, started_at, max(position_at) AS ended_at, count(*) AS positions
FROM (
    SELECT *,
        max(if(goes_on, NULL, position_at)) OVER (PARTITION BY vehicle ORDER BY position_at)
            AS started_at
    FROM marked
)
GROUP BY ALL
