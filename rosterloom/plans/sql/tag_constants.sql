-- uses: named_rows
SELECT file_path, row_no, source, 'oncology' AS therapeutic_area FROM named_rows
