-- uses: named_rows profile_table
SELECT file_path, row_no, transaction_id AS hcp_profile_transaction_id, kept.source_url
FROM named_rows LEFT JOIN profile_table AS kept USING (source, source_id)
