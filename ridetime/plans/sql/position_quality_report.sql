-- What became of the reports of each date and line.
-- uses: reports
SELECT run_date, line, outcome, count(*) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY run_date, line) AS share
FROM (
    SELECT timezone('UTC', run_at)::date AS run_date, line,
        row_number() OVER (
            PARTITION BY reason, line, direction, vehicle, position_at ORDER BY run_at
        ) AS copy_no,
        coalesce(reason, if(copy_no = 1, 'kept', 'duplicate')) AS outcome
    FROM reports
)
GROUP BY run_date, line, outcome
