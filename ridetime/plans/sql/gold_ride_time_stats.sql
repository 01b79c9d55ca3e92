-- Storing each layer on the way changes nothing.
-- uses: ride_time_stats
SELECT * FROM ride_time_stats
