-- Every row with a name, repeats included, with its name parts and person id.
-- uses: conformed_rows
WITH tokenised AS (
    SELECT * REPLACE (regexp_replace(dedup_id, '^([0-9]+)\.0$', '\1') AS dedup_id,
                      regexp_replace(year, '^([0-9]+)\.0$', '\1') AS year),
           [regexp_replace(lower(trim(token, {white_space})),
                           '[^a-z0-9' || {white_space} || ']', '', 'g')
            FOR token IN string_split(hcp_full_name, ' ')] AS tokens
    FROM conformed_rows
    WHERE hcp_full_name IS NOT NULL
)
SELECT * EXCLUDE (tokens),
       tokens[1] AS hcp_first_name,
       CASE WHEN len(tokens) > 2 THEN tokens[2] END AS hcp_middle_name,
       tokens[-1] AS hcp_last_name,
       'cme' AS source,
       sha256(hcp_first_name || coalesce(hcp_middle_name, 'None') || hcp_last_name
              || coalesce(lower(dedup_id), 'nan')) AS source_id
FROM tokenised
