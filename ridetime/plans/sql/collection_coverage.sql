-- Every expected minute held against the covered ones.
-- uses: covered_minutes
SELECT collector, DATE '1970-01-01' + (minute_no // 1440)::int AS run_date,
    count(*)::int AS expected_minutes,
    count(c.minute_no)::int AS covered_minutes,
    (count(*) FILTER (usable))::int AS usable_minutes,
    count(c.minute_no) / count(*) AS coverage
FROM (
    SELECT collector, unnest(generate_series(min(minute_no), max(minute_no))) AS minute_no
    FROM covered_minutes
    GROUP BY collector
)
LEFT JOIN covered_minutes c USING (collector, minute_no)
GROUP BY ALL
