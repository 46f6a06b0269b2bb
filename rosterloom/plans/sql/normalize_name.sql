-- uses: conformed_rows named_rows
SELECT file_path, row_no, conformed_rows.hcp_full_name,
       hcp_first_name, hcp_middle_name, hcp_last_name
FROM conformed_rows LEFT JOIN named_rows USING (file_path, row_no)
