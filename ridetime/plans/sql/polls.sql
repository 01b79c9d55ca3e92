-- One row per poll.
-- uses: snapshots
SELECT source_file, collector, source, run_at,
    poll.line, poll.direction, poll.code, poll.error, poll.response
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS poll FROM snapshots)
