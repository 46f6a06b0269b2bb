-- uses: membership_table trial_run
SELECT * FROM stored_memberships ANTI JOIN membership_table USING (transaction_id)
UNION ALL BY NAME
SELECT built.*, if(held.transaction_id IS NULL, run_time, held.created_at) AS created_at,
       run_time AS updated_at
FROM membership_table AS built LEFT JOIN stored_memberships AS held USING (transaction_id),
     trial_run
