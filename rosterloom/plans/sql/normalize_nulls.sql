SELECT file_path, row_no, modified_at,
       nullif(COLUMNS(* EXCLUDE (file_path, row_no, modified_at)), '')
FROM roster_rows
