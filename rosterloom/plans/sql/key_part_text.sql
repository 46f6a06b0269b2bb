-- uses: named_rows
SELECT file_path, row_no, hcp_first_name, coalesce(hcp_middle_name, 'None') AS hcp_middle_name,
       hcp_last_name, coalesce(lower(dedup_id), 'nan') AS dedup_id
FROM named_rows
