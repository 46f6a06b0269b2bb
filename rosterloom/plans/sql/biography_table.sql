-- uses: staged_entries
SELECT source, source_id, clean_disclosure AS cme_disclosure, clean_overview AS overview,
       profile_id AS hcp_profile_transaction_id,
       sha256(source || source_id || coalesce(clean_overview, 'none')
              || coalesce(clean_disclosure, 'none')) AS transaction_id
FROM staged_entries
WHERE staged_entries.overview IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_path, row_no) = 1
