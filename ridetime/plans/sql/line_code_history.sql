-- Runs of consecutive editions that list a code.
WITH editions AS (
    SELECT published_at, row_number() OVER (ORDER BY published_at) AS edition_no,
        lead(published_at) OVER (ORDER BY published_at) AS superseded_at
    FROM (SELECT DISTINCT published_at FROM line_registry)
)
SELECT lt AS line_number, tl AS suffix, sl AS direction, cl AS code,
    min(published_at) AS valid_from, last(superseded_at ORDER BY published_at) AS valid_to
FROM (
    SELECT *,
        edition_no - dense_rank() OVER (PARTITION BY lt, tl, sl, cl ORDER BY edition_no) AS run
    FROM line_registry JOIN editions USING (published_at)
    WHERE lt IS NOT NULL AND tl IS NOT NULL AND sl IS NOT NULL
)
GROUP BY lt, tl, sl, cl, run
