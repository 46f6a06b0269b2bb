-- uses: profile_table trial_run
SELECT * FROM stored_profiles ANTI JOIN profile_table USING (transaction_id)
UNION ALL BY NAME
SELECT built.*, if(held.transaction_id IS NULL, run_time, held.created_at) AS created_at,
       run_time AS updated_at
FROM profile_table AS built LEFT JOIN stored_profiles AS held USING (transaction_id), trial_run
