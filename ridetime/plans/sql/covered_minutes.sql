-- The minutes since 1970 in which each collector ran.
-- uses: snapshots
SELECT collector, epoch_us(run_at) // 60000000 AS minute_no,
    bool_or(len([p FOR p IN lines IF p.error IS NULL AND p.response IS NOT NULL]) > 0) AS usable
FROM snapshots
WHERE run_at IS NOT NULL
GROUP BY ALL
