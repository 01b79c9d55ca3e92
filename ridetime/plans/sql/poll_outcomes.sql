-- The answer or error of each route of each fetched run.
-- uses: resolve_line_codes
WITH answers AS (
    SELECT *,
        CASE
            WHEN error IS NOT NULL OR coalesce(body, '') = '' THEN 'NULL'
            WHEN json_valid(body) THEN json_type(body)
            ELSE 'INVALID'
        END AS kind,
        if(kind = 'OBJECT', body, NULL) AS response
    FROM poll_results
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, code ORDER BY requested_at, error NULLS FIRST, body NULLS FIRST
    )
),
runs AS (
    SELECT run_id, source,
        (SELECT max(published_at) FROM line_registry WHERE published_at <= run_at) AS published_at
    FROM collector_runs
)
SELECT run_id, line, direction, code, sign_main, sign_secondary, requested_at,
    if(kind NOT IN ('NULL', 'OBJECT'), 'JSONDecodeError: invalid body', error) AS error,
    response IS NOT NULL AS has_response,
    json_extract_string(response, 'hr') AS hr,
    coalesce(json_array_length(response, 'vs'), 0)::int AS vehicles
FROM runs
JOIN resolve_line_codes USING (source, published_at)
LEFT JOIN answers USING (run_id, code)
