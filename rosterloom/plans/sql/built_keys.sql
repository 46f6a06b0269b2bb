-- uses: conform_schema profile_table institution_table membership_table affiliation_table
-- uses: specialization_table contact_table credential_table biography_table
SELECT 'continuing_medical_education' AS table_name, transaction_id AS row_key,
       violation IS NOT NULL AS refused
FROM conform_schema
UNION ALL SELECT 'hcp_profile', transaction_id, false FROM profile_table
UNION ALL SELECT 'affiliation_master', affiliation_id, false FROM institution_table
UNION ALL SELECT 'hcp_membership_and_committee', transaction_id, false FROM membership_table
UNION ALL SELECT 'hcp_affiliation', transaction_id, false FROM affiliation_table
UNION ALL SELECT 'hcp_specialization', transaction_id, false FROM specialization_table
UNION ALL SELECT 'hcp_contact', transaction_id, false FROM contact_table
UNION ALL SELECT 'hcp_credential', transaction_id, false FROM credential_table
UNION ALL SELECT 'hcp_add_features', transaction_id, false FROM biography_table
