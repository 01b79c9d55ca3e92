-- Watched routes that an edition doesn't list.
-- uses: resolve_line_codes
SELECT unnest((SELECT list(DISTINCT published_at) FROM line_registry)) AS published_at,
    source, line, direction
FROM watched_routes
EXCEPT
SELECT published_at, source, line, direction FROM resolve_line_codes
