SELECT DISTINCT hcp_profile_transaction_id AS person, member_of AS event
FROM stored_memberships
WHERE hcp_profile_transaction_id IS NOT NULL AND member_of IS NOT NULL
