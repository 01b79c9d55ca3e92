-- The key and health of each fetched run.
-- uses: poll_outcomes
SELECT run_id,
    'raw/positions/' || collector || strftime(
        timezone('UTC', run_at), '/dt=%Y-%m-%d/hour=%H/positions_%Y%m%dT%H%M%SZ.json.gz'
    ) AS object_key,
    count(code)::int AS polls,
    coalesce(sum(vehicles), 0)::int AS vehicles,
    (count(*) FILTER (error <> ''))::int AS failed,
    polls > 0 AND failed = polls AS all_failed
FROM collector_runs LEFT JOIN poll_outcomes USING (run_id)
GROUP BY 1, 2
