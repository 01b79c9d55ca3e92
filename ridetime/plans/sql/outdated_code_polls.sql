-- Polls whose code the edition in force doesn't list.
-- uses: polls
SELECT collector, line, direction, code, count(*) AS polls,
    coalesce(sum(len(response.vs)), 0)::bigint AS reports,
    min(run_at) AS first_at, max(run_at) AS last_at
FROM polls p
ASOF JOIN (SELECT DISTINCT published_at FROM line_registry) e ON p.run_at >= e.published_at
WHERE line IS NOT NULL AND direction IS NOT NULL AND code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM line_registry r
    WHERE r.published_at = e.published_at AND r.cl = p.code
        AND p.line = r.lt || '-' || r.tl AND r.tl >= 0 AND p.direction = r.sl
)
GROUP BY ALL
