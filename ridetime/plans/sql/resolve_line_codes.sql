-- Watched routes with the registry rows that list them.
SELECT published_at, source, line, direction, cl AS code, tp AS sign_main, ts AS sign_secondary
FROM (SELECT DISTINCT * FROM watched_routes) w
JOIN line_registry r ON w.line = r.lt || '-' || r.tl AND r.tl >= 0 AND w.direction = r.sl
