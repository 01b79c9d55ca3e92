-- One row per vehicle report, with the first cleaning rule that it breaks.
-- uses: polls
SELECT *,
    CASE
        WHEN error IS NOT NULL THEN 'failed_poll'
        WHEN (lat BETWEEN -24.1 AND -23.3 AND lon BETWEEN -47.0 AND -46.3) IS NOT TRUE
            THEN 'outside_box'
        WHEN position_at IS NULL THEN 'no_time'
        WHEN run_at IS NULL THEN 'no_run_time'
        WHEN epoch_us(position_at) - epoch_us(run_at) > 60000000 THEN 'future'
        WHEN epoch_us(run_at) - epoch_us(position_at) > 300000000 THEN 'stale'
    END AS reason
FROM (
    SELECT source_file, run_at, error, line, direction, code AS line_code,
        entry.p AS vehicle, entry.a AS accessible, entry.ta AS time_text,
        entry.py AS lat, entry.px AS lon,
        CASE
            WHEN regexp_full_match(entry.ta, '\d{4}-\d\d-\d\dT[\d:.]{8,}(Z|[+-][\d:]+)')
                THEN try_cast(entry.ta AS timestamptz)
            WHEN regexp_full_match(entry.ta, '\d{4}-\d\d-\d\dT[\d:.]{8,}')
                THEN try_cast(entry.ta || 'Z' AS timestamptz)
        END AS position_at
    FROM (SELECT * EXCLUDE (response), unnest(response.vs) AS entry FROM polls)
)
