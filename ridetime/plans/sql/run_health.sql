-- Counts per archived run.
-- uses: polls
SELECT source_file, collector, run_at,
    coalesce(c.polls, 0)::int AS polls,
    coalesce(c.vehicles, 0)::int AS vehicles,
    coalesce(c.failed, 0)::int AS failed,
    coalesce(c.failed = c.polls, false) AS all_failed
FROM snapshots
LEFT JOIN (
    SELECT source_file, count(*) AS polls, sum(len(response.vs)) AS vehicles,
        count(*) FILTER (error <> '') AS failed
    FROM polls
    GROUP BY ALL
) c USING (source_file)
