-- uses: named_rows
SELECT source_id, any_value(affiliation ORDER BY file_path, row_no) AS affiliation,
       any_value(contact ORDER BY file_path, row_no) AS contact,
       any_value(source_url ORDER BY file_path, row_no) AS source_url
FROM named_rows
GROUP BY source_id
