-- uses: staged_entries institution_table
SELECT DISTINCT source, source_id, reference, affiliation_id,
       profile_id AS hcp_profile_transaction_id,
       sha256(source || source_id || coalesce(affiliation_id, 'nan')) AS transaction_id
FROM staged_entries LEFT JOIN institution_table USING (affiliation_id)
