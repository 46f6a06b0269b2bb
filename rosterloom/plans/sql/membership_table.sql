-- uses: staged_entries
SELECT source, source_id, lower(designation) AS designation, year, 'oncology' AS therapeutic_area,
       event_id AS member_of, profile_id AS hcp_profile_transaction_id,
       membership_id AS transaction_id
FROM staged_entries
WHERE membership_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY membership_id ORDER BY file_path, row_no) = 1
