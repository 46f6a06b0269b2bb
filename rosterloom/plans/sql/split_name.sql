-- uses: conformed_rows
SELECT file_path, row_no, hcp_full_name, tokens[1] AS hcp_first_name,
       CASE WHEN len(tokens) > 2 THEN tokens[2] END AS hcp_middle_name, tokens[-1] AS hcp_last_name
FROM (SELECT *, string_split(hcp_full_name, ' ') AS tokens FROM conformed_rows)
