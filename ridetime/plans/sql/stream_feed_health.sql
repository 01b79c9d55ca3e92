-- Run health per feed and quarter of an hour.
-- uses: run_health
SELECT source, to_timestamp(epoch_us(h.run_at) // 900000000 * 900) AS window_start,
    count(*) AS snapshots, sum(h.polls)::bigint AS polls, sum(failed)::bigint AS failed,
    sum(vehicles)::bigint AS vehicles, count(*) FILTER (all_failed) AS failed_runs
FROM run_health h JOIN raw_snapshots USING (source_file)
WHERE h.run_at IS NOT NULL
GROUP BY ALL
