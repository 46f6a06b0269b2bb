-- uses: keyed_rows stage_rows
SELECT * FROM keyed_rows SEMI JOIN stage_rows USING (file_path, row_no)
