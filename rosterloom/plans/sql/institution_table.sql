-- uses: staged_entries
SELECT source AS reference, affiliation, nullif(place[1], '') AS city,
       nullif(place[2], '') AS state, nullif(place[3], '') AS country, affiliation_id
FROM staged_entries
WHERE affiliation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY affiliation_id ORDER BY file_path, row_no) = 1
