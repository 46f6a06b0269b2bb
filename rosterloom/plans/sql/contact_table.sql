-- uses: staged_entries
SELECT source, source_id, clean_contact AS contact, profile_id AS hcp_profile_transaction_id,
       'email' AS contact_type,
       sha256(source || source_id || 'email' || coalesce(clean_contact, 'None')) AS transaction_id
FROM staged_entries
WHERE staged_entries.contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_path, row_no) = 1
