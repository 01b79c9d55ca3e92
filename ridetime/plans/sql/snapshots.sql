-- Raw snapshots with their run time parsed.
SELECT source_file, collector, landed_at, source, lines,
    CASE
        WHEN regexp_full_match(run_at, '\d{4}-\d\d-\d\dT[\d:.]{8,}(Z|[+-][\d:]+)')
            THEN try_cast(run_at AS timestamptz)
        WHEN regexp_full_match(run_at, '\d{4}-\d\d-\d\dT[\d:.]{8,}')
            THEN try_cast(run_at || 'Z' AS timestamptz)
    END AS run_at
FROM raw_snapshots
