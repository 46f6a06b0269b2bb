-- uses: conformed_rows
SELECT file_path, row_no, trim(lower(COLUMNS(['city', 'state', 'country'])), {white_space}),
       trim(lower(credential), {white_space}) AS credential
FROM conformed_rows
