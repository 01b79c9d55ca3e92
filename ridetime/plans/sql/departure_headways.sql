-- The time between neighbouring departures of each trip and line, unless collection paused in it.
-- uses: dated_trips, polls
WITH pauses AS (
    SELECT line, lag(run_at) OVER (PARTITION BY line ORDER BY run_at) AS paused_at, run_at
    FROM polls
    WHERE error IS NULL AND run_at IS NOT NULL
    QUALIFY epoch_us(run_at) - epoch_us(paused_at) > 300000000
), gaps AS (
    SELECT *, lag(departed_at) OVER (PARTITION BY trip, line ORDER BY departed_at) AS prev_at
    FROM dated_trips
    QUALIFY prev_at IS NOT NULL
), measured AS (
    SELECT trip, line, day_type,
        CASE WHEN prev_at = departed_at OR NOT EXISTS (
            FROM pauses p
            WHERE p.line IS NOT DISTINCT FROM g.line
                AND paused_at < departed_at AND run_at > prev_at
        ) THEN epoch_us(departed_at) // 1000000 - epoch_us(prev_at) // 1000000 END AS seconds
    FROM gaps g
)
SELECT trip, line, day_type,
    count(seconds) AS headways,
    avg(seconds) / 60 AS mean_minutes,
    sum(seconds * seconds) / nullif(sum(seconds), 0) / 120 AS wait_minutes,
    avg((seconds < 120)::int) AS bunched_share,
    count(*) - count(seconds) AS interrupted
FROM measured
GROUP BY ALL
