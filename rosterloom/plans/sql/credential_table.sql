-- uses: staged_entries
SELECT source, source_id, clean_credential AS credential, profile_id AS hcp_profile_transaction_id,
       sha256(source || source_id || coalesce(clean_credential, 'none')) AS transaction_id
FROM staged_entries
WHERE staged_entries.credential IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_path, row_no) = 1
