-- Trips, by way of visits: the long route that the job's single pass has to agree with.
-- uses: visit_pair_outcomes
SELECT zone || '_to_' || next_zone AS trip, line, direction, vehicle,
    left_at AS departed_at, next_entered_at AS arrived_at,
    ((gap_s + 3) // 6) / 10 AS ride_minutes,
    timezone('America/Sao_Paulo', left_at) AS departed_local
FROM visit_pair_outcomes
WHERE outcome = 'trip'
