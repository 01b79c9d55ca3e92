-- Each GPS fix of an identified vehicle, with the runs that reported it.
-- uses: reports
SELECT vehicle, position_at,
    min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(DISTINCT run_at) AS runs
FROM reports
WHERE error IS NULL AND vehicle IS NOT NULL AND position_at IS NOT NULL AND run_at IS NOT NULL
GROUP BY ALL
