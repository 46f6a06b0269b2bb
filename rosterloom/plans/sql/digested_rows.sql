-- Each stored row and each built row that a load accepts, with the digest of its values.
-- uses: conform_schema profile_table institution_table membership_table affiliation_table
-- uses: specialization_table contact_table credential_table biography_table
WITH listed AS (
    SELECT 'continuing_medical_education' AS table_name, *,
           [cme_name, cme_url, sponsor, therapeutic_area, topic, transaction_id, year::VARCHAR]
               AS cells
    FROM (FROM stored_events UNION ALL BY NAME
          SELECT *, true AS built FROM conform_schema WHERE violation IS NULL)
    UNION ALL BY NAME
    SELECT 'hcp_profile' AS table_name, *,
           [hcp_first_name, hcp_last_name, hcp_middle_name, source, source_id, source_url,
            transaction_id] AS cells
    FROM (FROM stored_profiles UNION ALL BY NAME SELECT *, true AS built FROM profile_table)
    UNION ALL BY NAME
    SELECT 'affiliation_master' AS table_name, *,
           [affiliation, affiliation_id, city, country, reference, state] AS cells
    FROM (FROM stored_institutions UNION ALL BY NAME SELECT *, true AS built FROM institution_table)
    UNION ALL BY NAME
    SELECT 'hcp_membership_and_committee' AS table_name, *,
           [designation, hcp_profile_transaction_id, member_of, source, source_id, therapeutic_area,
            transaction_id, year] AS cells
    FROM (FROM stored_memberships UNION ALL BY NAME SELECT *, true AS built FROM membership_table)
    UNION ALL BY NAME
    SELECT 'hcp_affiliation' AS table_name, *,
           [affiliation_id, hcp_profile_transaction_id, reference, source, source_id,
            transaction_id] AS cells
    FROM (FROM stored_affiliations UNION ALL BY NAME SELECT *, true AS built FROM affiliation_table)
    UNION ALL BY NAME
    SELECT 'hcp_contact' AS table_name, *,
           [contact, contact_type, hcp_profile_transaction_id, source, source_id, transaction_id]
               AS cells
    FROM (FROM stored_contacts UNION ALL BY NAME SELECT *, true AS built FROM contact_table)
    UNION ALL BY NAME
    SELECT 'hcp_specialization' AS table_name, *, true AS built,
           [hcp_profile_transaction_id, source, source_id, specialization, transaction_id] AS cells
    FROM specialization_table
    UNION ALL BY NAME
    SELECT 'hcp_credential' AS table_name, *, true AS built,
           [credential, hcp_profile_transaction_id, source, source_id, transaction_id] AS cells
    FROM credential_table
    UNION ALL BY NAME
    SELECT 'hcp_add_features' AS table_name, *, true AS built,
           [cme_disclosure, hcp_profile_transaction_id, overview, source, source_id, transaction_id]
               AS cells
    FROM biography_table
)
SELECT table_name, coalesce(transaction_id, affiliation_id) AS row_key, source_id,
       coalesce(cme_url, source_url, affiliation) AS kept_value,
       sha256(array_to_string([coalesce(cell, '<null>') FOR cell IN cells], '|')) AS row_digest,
       built IS NOT NULL AS is_built, created_at, updated_at
FROM listed
