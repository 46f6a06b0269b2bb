-- uses: institution_table trial_run
SELECT institution_table.*, run_time AS created_at, run_time AS updated_at
FROM institution_table, trial_run
