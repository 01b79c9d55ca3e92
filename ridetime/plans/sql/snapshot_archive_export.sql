-- What each date and hour of the archive has to hold.
-- uses: snapshots
SELECT filed::date AS dt, hour(filed)::int AS hour_utc, count(*) AS snapshots,
    coalesce(sum(len(lines)), 0)::bigint AS polls,
    coalesce(sum(len([p FOR p IN lines IF p.error IS NOT NULL])), 0)::bigint AS errors,
    coalesce(sum(list_sum([len(p.response.vs) FOR p IN lines])), 0)::bigint AS reports
FROM (SELECT lines, timezone('UTC', coalesce(run_at, landed_at)) AS filed FROM snapshots)
GROUP BY ALL
