-- Delays and overtaken files per collector and date.
-- uses: snapshots
SELECT collector, timezone('UTC', run_at)::date AS run_date, count(*) AS snapshots,
    max(epoch_us(landed_at) // 1000000 - epoch_us(run_at) // 1000000) AS max_delay_s,
    count(*) FILTER (overtaken_at < landed_at) AS out_of_order,
    count(*) FILTER (landed_at > timezone('America/Sao_Paulo', refresh_clock)) AS missed_refresh
FROM (
    SELECT collector, run_at, landed_at,
        min(landed_at) OVER (
            PARTITION BY collector ORDER BY epoch_us(run_at)
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS overtaken_at,
        (timezone('America/Sao_Paulo', run_at) - INTERVAL 5 HOUR)::date + INTERVAL 29 HOUR
            AS refresh_clock
    FROM snapshots
    WHERE run_at IS NOT NULL
)
GROUP BY ALL
