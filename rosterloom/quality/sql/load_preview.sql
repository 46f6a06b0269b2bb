-- uses: conform_schema profile_table institution_table membership_table affiliation_table
-- uses: contact_table
WITH built AS (
    SELECT 'continuing_medical_education' AS table_name, transaction_id AS row_key,
           to_json(t) AS cells
    FROM conform_schema AS t WHERE violation IS NULL
    UNION ALL SELECT 'hcp_profile', transaction_id, to_json(t) FROM profile_table AS t
    UNION ALL SELECT 'affiliation_master', affiliation_id, to_json(t) FROM institution_table AS t
    UNION ALL SELECT 'hcp_membership_and_committee', transaction_id, to_json(t)
              FROM membership_table AS t
    UNION ALL SELECT 'hcp_affiliation', transaction_id, to_json(t) FROM affiliation_table AS t
    UNION ALL SELECT 'hcp_contact', transaction_id, to_json(t) FROM contact_table AS t
), held AS (
    SELECT 'continuing_medical_education' AS table_name, transaction_id AS row_key,
           to_json(t) AS cells
    FROM stored_events AS t
    UNION ALL SELECT 'hcp_profile', transaction_id, to_json(t) FROM stored_profiles AS t
    UNION ALL SELECT 'affiliation_master', affiliation_id, to_json(t) FROM stored_institutions AS t
    UNION ALL SELECT 'hcp_membership_and_committee', transaction_id, to_json(t)
              FROM stored_memberships AS t
    UNION ALL SELECT 'hcp_affiliation', transaction_id, to_json(t) FROM stored_affiliations AS t
    UNION ALL SELECT 'hcp_contact', transaction_id, to_json(t) FROM stored_contacts AS t
), compared AS (
    SELECT table_name, row_key, built.cells AS built_cells, held.cells AS held_cells,
           [name FOR name IN json_keys(held.cells)
            IF name NOT IN ('created_at', 'updated_at')
            AND (built.cells ->> name) IS DISTINCT FROM (held.cells ->> name)] AS differing
    FROM built FULL JOIN held USING (table_name, row_key)
)
SELECT table_name, row_key,
       CASE WHEN held_cells IS NULL THEN 'new'
            WHEN built_cells IS NULL THEN 'stored_only'
            WHEN len(differing) = 0 THEN 'same'
            ELSE 'different' END AS change,
       CASE WHEN change = 'different' THEN array_to_string(list_sort(differing), ',') END
           AS changed_columns
FROM compared
