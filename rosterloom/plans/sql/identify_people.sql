-- uses: named_rows stage_rows
SELECT * EXCLUDE (modified_at) FROM named_rows SEMI JOIN stage_rows USING (file_path, row_no)
