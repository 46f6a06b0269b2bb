-- uses: conformed_rows
SELECT file_path, row_no, affiliation, city, state, country
FROM conformed_rows
QUALIFY row_number() OVER (PARTITION BY affiliation, city, state, country
                           ORDER BY file_path, row_no) = 1
