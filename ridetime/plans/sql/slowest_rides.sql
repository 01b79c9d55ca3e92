-- The ten slowest rides per trip and date.
-- uses: dated_trips
SELECT trip, local_date,
    row_number() OVER (
        PARTITION BY trip, local_date
        ORDER BY ride_minutes DESC, departed_at,
            line NULLS FIRST, direction NULLS FIRST, vehicle NULLS FIRST
    )::int AS place,
    line, direction, vehicle, departed_at, ride_minutes
FROM dated_trips
QUALIFY place <= 10
