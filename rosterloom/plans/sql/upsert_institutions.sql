-- uses: institution_table trial_run
SELECT * FROM stored_institutions ANTI JOIN institution_table USING (affiliation_id)
UNION ALL BY NAME
SELECT built.*, if(held.affiliation_id IS NULL, run_time, held.created_at) AS created_at,
       run_time AS updated_at
FROM institution_table AS built LEFT JOIN stored_institutions AS held USING (affiliation_id),
     trial_run
