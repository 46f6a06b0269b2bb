-- uses: named_rows
SELECT source_id, hcp_full_name, affiliation, contact
FROM named_rows
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY file_path, row_no) = 1
