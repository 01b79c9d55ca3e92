-- Each request with the statistics of its bucket.
-- uses: ride_time_stats
SELECT request_id, day_type, hour_local, coalesce(trips, 0) AS trips, p50_minutes, p90_minutes
FROM (
    SELECT DISTINCT request_id, trip, timezone('America/Sao_Paulo', asked_at) AS clock,
        CASE WHEN isodow(clock) >= 6 THEN 'weekend' WHEN isodow(clock) < 6 THEN 'weekday' END
            AS day_type,
        hour(clock)::int AS hour_local
    FROM ride_requests
)
LEFT JOIN ride_time_stats USING (trip, day_type, hour_local)
