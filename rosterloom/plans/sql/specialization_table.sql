-- uses: staged_entries
SELECT DISTINCT source, source_id, specialty AS specialization,
       profile_id AS hcp_profile_transaction_id,
       sha256(source || source_id || specialty) AS transaction_id
FROM (SELECT *, unnest(specialties) AS specialty FROM staged_entries)
WHERE specialty <> ''
