-- uses: conform_schema trial_run
SELECT * FROM stored_events
UNION ALL BY NAME
SELECT built.* EXCLUDE (year_text, violation), run_time AS created_at, run_time AS updated_at
FROM conform_schema AS built ANTI JOIN stored_events USING (transaction_id), trial_run
WHERE violation IS NULL
