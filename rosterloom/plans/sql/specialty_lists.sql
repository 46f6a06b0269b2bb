-- uses: conformed_rows
SELECT file_path, row_no, specialization,
       [trim(item, {white_space}) FOR item IN string_split(lower(specialization), ',')] AS listed
FROM conformed_rows
