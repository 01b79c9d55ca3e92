-- Order statistics around each percentile.
-- uses: dated_trips
SELECT trip, day_type, hour_local, pct, n AS trips,
    sorted[(n * pct + 99) // 100] AS estimate_minutes,
    if(low >= 1, sorted[low], NULL) AS low_minutes,
    sorted[high] AS high_minutes
FROM (
    SELECT *, pct / 100 AS q, 1.96 * sqrt(n * q * (1 - q)) AS spread,
        floor(n * q - spread)::bigint AS low, ceil(n * q + spread)::bigint + 1 AS high
    FROM (
        SELECT trip, day_type, hour_local, unnest([50, 90]) AS pct,
            count(*) AS n, list(ride_minutes ORDER BY ride_minutes) AS sorted
        FROM dated_trips
        GROUP BY 1, 2, 3
    )
)
