-- Every poll with the number of its reports.
-- uses: polls
SELECT source_file, run_at, line, direction, code, error,
    coalesce(len(response.vs), 0)::int AS reports
FROM polls
