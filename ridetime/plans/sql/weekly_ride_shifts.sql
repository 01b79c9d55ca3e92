-- Each week's rides of a line against those of the week before, pair by pair.
-- uses: dated_trips
WITH compared AS (
    SELECT a.trip, a.line, date_trunc('week', a.local_date)::date AS week_start,
        count(DISTINCT (a.direction, a.vehicle, a.departed_at)) AS trips,
        count(*) // trips AS previous_trips,
        avg((sign(a.ride_minutes - b.ride_minutes) + 1) / 2) AS slower_chance
    FROM dated_trips a
    JOIN dated_trips b ON a.trip = b.trip AND a.line IS NOT DISTINCT FROM b.line
        AND date_trunc('week', a.local_date) = date_trunc('week', b.local_date + 7)
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT c.*, (rank() OVER fortnight + count(*) OVER fortnight) / 2 AS mid_rank
    FROM compared c
    JOIN dated_trips t ON t.trip = c.trip AND t.line IS NOT DISTINCT FROM c.line
        AND t.local_date BETWEEN week_start - 7 AND week_start + 6
    WINDOW fortnight AS (PARTITION BY c.trip, c.line, week_start ORDER BY ride_minutes)
), spread AS (
    SELECT * EXCLUDE (mid_rank), var_pop(mid_rank) AS rank_variance FROM ranked GROUP BY ALL
)
SELECT * EXCLUDE (rank_variance),
    coalesce((slower_chance - 0.5) * sqrt(
        trips * previous_trips * (trips + previous_trips - 1) / nullif(rank_variance, 0)
    ), 0) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'slower' WHEN z_score < -1.96 THEN 'faster' ELSE 'none' END
        AS shift
FROM spread
