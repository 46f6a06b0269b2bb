-- uses: conformed_rows
SELECT file_path, row_no, year,
       if(regexp_full_match(year, '[0-9]+\.0'), year[:-3], year) AS year_text
FROM conformed_rows
