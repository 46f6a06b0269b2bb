-- uses: specialization_table trial_run
SELECT transaction_id, source, source_id, specialization, hcp_profile_transaction_id,
       run_time AS created_at, run_time AS updated_at
FROM specialization_table, trial_run
