-- The length of visits by zone and local time.
-- uses: zone_visits
SELECT zone, if(isodow(clock) >= 6, 'weekend', 'weekday') AS day_type,
    hour(clock)::int AS hour_local,
    count(*) AS visits,
    count(*) FILTER (sightings = 1) AS single_sightings,
    quantile_disc(dwell_s, 0.5) AS p50_dwell_s,
    quantile_disc(dwell_s, 0.9) AS p90_dwell_s
FROM (
    SELECT *, timezone('America/Sao_Paulo', entered_at) AS clock,
        epoch_us(left_at) // 1000000 - epoch_us(entered_at) // 1000000 AS dwell_s
    FROM zone_visits
)
GROUP BY ALL
