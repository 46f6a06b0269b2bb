SELECT 'continuing_medical_education' AS table_name, transaction_id AS row_key,
       created_at, updated_at
FROM stored_events
UNION ALL SELECT 'hcp_profile', transaction_id, created_at, updated_at FROM stored_profiles
UNION ALL SELECT 'affiliation_master', affiliation_id, created_at, updated_at
          FROM stored_institutions
UNION ALL SELECT 'hcp_membership_and_committee', transaction_id, created_at, updated_at
          FROM stored_memberships
UNION ALL SELECT 'hcp_affiliation', transaction_id, created_at, updated_at FROM stored_affiliations
UNION ALL SELECT 'hcp_contact', transaction_id, created_at, updated_at FROM stored_contacts
