-- uses: content_key event_table
SELECT file_path, row_no, member_of, therapeutic_area, cme_name, cme_url
FROM content_key JOIN event_table ON member_of = transaction_id
