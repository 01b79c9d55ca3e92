-- Mean speed by map cell and local time.
-- uses: track_steps
SELECT floor(prev_lat * 200)::int AS cell_y, floor(prev_lon * 200)::int AS cell_x,
    if(isodow(clock) >= 6, 'weekend', 'weekday') AS day_type,
    hour(clock)::int AS hour_local,
    count(*) AS segments,
    sum(step_m) / sum(step_s) * 3.6 AS mean_kmh
FROM (SELECT *, timezone('America/Sao_Paulo', prev_at) AS clock FROM track_steps)
WHERE vehicle IS NOT NULL AND step_s <= 300 AND step_kmh <= 120
GROUP BY ALL
