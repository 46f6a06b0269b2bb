-- uses: staged_entries
SELECT source_id, source,
       nullif(first(hcp_first_name ORDER BY file_path, row_no), '') AS hcp_first_name,
       nullif(first(hcp_middle_name ORDER BY file_path, row_no), '') AS hcp_middle_name,
       nullif(first(hcp_last_name ORDER BY file_path, row_no), '') AS hcp_last_name,
       first(source_url ORDER BY file_path, row_no) FILTER (source_url IS NOT NULL) AS source_url,
       profile_id AS transaction_id
FROM staged_entries
GROUP BY source_id, source, profile_id
