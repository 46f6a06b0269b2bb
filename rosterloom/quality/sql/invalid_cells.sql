-- uses: valid_provider_numbers
SELECT file_path, row_no, 'npi' AS column_name, npi AS cell_value, completed_by
FROM roster_rows ANTI JOIN valid_provider_numbers USING (npi)
WHERE npi <> ''
UNION ALL
SELECT file_path, row_no, 'email', email, completed_by
FROM (SELECT *, trim(email, {white_space}) AS address FROM roster_rows)
WHERE email <> ''
  AND (regexp_matches(address, '[' || {white_space} || ']')
       OR address LIKE '%@%@%' OR address NOT LIKE '_%@_%._%')
UNION ALL
SELECT file_path, row_no, 'year', year, completed_by
FROM roster_rows
WHERE year <> '' AND NOT regexp_full_match(year, '[1-9][0-9]{3}(\.0)?')
