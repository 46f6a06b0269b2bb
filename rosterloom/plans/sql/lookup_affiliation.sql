-- uses: content_key institution_table
SELECT file_path, row_no, affiliation_id, reference, affiliation
FROM content_key LEFT JOIN institution_table USING (affiliation_id)
