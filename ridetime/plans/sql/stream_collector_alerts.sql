-- Healthy runs that more than five minutes of silence follow.
-- uses: run_health
SELECT collector, run_at AS last_ok_at,
    lead(run_at) OVER (PARTITION BY collector ORDER BY run_at) AS recovered_at
FROM (SELECT DISTINCT collector, run_at FROM run_health WHERE run_at IS NOT NULL AND NOT all_failed)
QUALIFY epoch_us(coalesce(recovered_at, (SELECT max(run_at) FROM snapshots)))
    - epoch_us(last_ok_at) > 300000000
