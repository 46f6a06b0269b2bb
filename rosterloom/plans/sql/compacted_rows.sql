-- Compaction changes nothing, so these are simply the rows after the three shifts.
-- uses: loaded_in_turn
SELECT table_name, row_key, row_digest, created_at, updated_at
FROM loaded_in_turn WHERE trial = 'shifts'
