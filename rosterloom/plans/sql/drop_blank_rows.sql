-- uses: conformed_rows
SELECT * EXCLUDE (modified_at)
FROM conformed_rows
WHERE list_count([*COLUMNS(* EXCLUDE (file_path, row_no, modified_at))]) > 0
