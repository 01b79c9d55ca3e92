-- Failed polls by feed, date and error type.
-- uses: polls
SELECT source, run_date, split_part(error, ':', 1) AS error_type, count(*) AS failed,
    count(DISTINCT collector) AS collectors, day_polls AS polls,
    count(*) / day_polls AS failed_share
FROM (
    SELECT source, collector, error, timezone('UTC', run_at)::date AS run_date,
        count(*) OVER (PARTITION BY source, run_date) AS day_polls
    FROM polls
)
WHERE error <> ''
GROUP BY source, run_date, error_type, day_polls
