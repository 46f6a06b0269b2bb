-- uses: keyed_rows
SELECT file_path, row_no, source_id, profile_id AS hcp_profile_transaction_id,
       event_id AS member_of, affiliation_id
FROM keyed_rows
