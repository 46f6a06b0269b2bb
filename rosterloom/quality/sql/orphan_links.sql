WITH links AS (
    SELECT 'stored_memberships' AS child_table, transaction_id,
           'hcp_profile_transaction_id' AS column_name, hcp_profile_transaction_id AS missing_key
    FROM stored_memberships
    UNION ALL
    SELECT 'stored_affiliations', transaction_id,
           'hcp_profile_transaction_id', hcp_profile_transaction_id
    FROM stored_affiliations
    UNION ALL
    SELECT 'stored_contacts', transaction_id,
           'hcp_profile_transaction_id', hcp_profile_transaction_id
    FROM stored_contacts
    UNION ALL
    SELECT 'stored_memberships', transaction_id, 'member_of', member_of FROM stored_memberships
    UNION ALL
    SELECT 'stored_affiliations', transaction_id, 'affiliation_id', affiliation_id
    FROM stored_affiliations
), parents AS (
    SELECT 'hcp_profile_transaction_id' AS column_name, transaction_id AS missing_key
    FROM stored_profiles
    UNION ALL SELECT 'member_of', transaction_id FROM stored_events
    UNION ALL SELECT 'affiliation_id', affiliation_id FROM stored_institutions
)
SELECT * FROM links ANTI JOIN parents USING (column_name, missing_key)
WHERE missing_key IS NOT NULL
