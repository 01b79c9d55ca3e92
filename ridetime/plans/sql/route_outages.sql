-- Failed runs of a route, grouped by the healthy run that follows them.
-- uses: polls
SELECT collector, line, direction, min(run_at) AS started_at, max(run_at) AS last_failed_at,
    count(*) AS runs, recovered_at
FROM (
    SELECT *,
        min(if(down, NULL, run_at)) OVER (
            PARTITION BY collector, line, direction ORDER BY run_at DESC
        ) AS recovered_at
    FROM (
        SELECT collector, line, direction, run_at, bool_and(coalesce(error, '') <> '') AS down
        FROM polls
        WHERE run_at IS NOT NULL
        GROUP BY ALL
    )
)
WHERE down
GROUP BY ALL
HAVING runs >= 3
