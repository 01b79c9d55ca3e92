-- The time from the start of each run to its last request, per collector and date.
-- uses: snapshots
SELECT collector, timezone('UTC', run_at)::date AS run_date,
    count(*) AS runs,
    count(*) FILTER (took > 40000000) AS over_budget,
    quantile_disc(ms, 0.5) AS p50_ms,
    quantile_disc(ms, 0.99) AS p99_ms,
    max(ms) AS max_ms
FROM (
    SELECT collector, run_at,
        max(epoch_us(try_cast(poll.requested_at AS timestamptz))) - epoch_us(run_at) AS took,
        floor(took / 1000)::bigint AS ms
    FROM (SELECT source_file, collector, run_at, unnest(lines) AS poll FROM snapshots)
    GROUP BY source_file, collector, run_at
)
WHERE took IS NOT NULL
GROUP BY ALL
