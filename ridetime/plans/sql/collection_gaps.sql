-- Stretches of minutes without a run.
-- uses: covered_minutes
SELECT collector, to_timestamp((minute_no + 1) * 60) AS gap_start,
    to_timestamp(next_no * 60) AS gap_end, next_no - minute_no - 1 AS missed_minutes
FROM (
    SELECT *, lead(minute_no) OVER (PARTITION BY collector ORDER BY minute_no) AS next_no
    FROM covered_minutes
)
WHERE next_no > minute_no + 1
