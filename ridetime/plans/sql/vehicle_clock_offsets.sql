-- The median offset of each vehicle's clock.
-- uses: fixes
SELECT vehicle, count(*) AS fixes,
    quantile_disc(offset_s, 0.5) AS median_offset_s,
    CASE
        WHEN median_offset_s > 60 THEN 'ahead' WHEN median_offset_s < -300 THEN 'behind' ELSE 'ok'
    END AS clock
FROM (
    SELECT vehicle, epoch_us(position_at) // 1000000 - epoch_us(first_run_at) // 1000000 AS offset_s
    FROM fixes
)
GROUP BY vehicle
