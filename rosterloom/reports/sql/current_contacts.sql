SELECT p.transaction_id AS profile_id, hcp_first_name, hcp_last_name, contact,
       c.updated_at AS last_seen_at,
       count(DISTINCT lower(contact)) OVER (PARTITION BY p.transaction_id) AS address_count
FROM stored_contacts AS c JOIN stored_profiles AS p ON hcp_profile_transaction_id = p.transaction_id
WHERE contact_type = 'email' AND contact IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.transaction_id
    ORDER BY c.updated_at DESC NULLS LAST, c.created_at DESC NULLS LAST, c.transaction_id
) = 1
