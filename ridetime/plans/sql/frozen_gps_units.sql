-- Fixes repeated for more than five minutes.
-- uses: fixes
SELECT * FROM fixes WHERE epoch_us(last_run_at) - epoch_us(first_run_at) > 300000000
