WITH legacy AS (
    SELECT * EXCLUDE (year, hcp_dedup, npi),
           [CASE WHEN number >= 0 AND number < 1e15 AND number = floor(number)
                 THEN number::BIGINT::VARCHAR END FOR number IN [year, hcp_dedup, npi]] AS digits
    FROM legacy_rows
), appended AS (
    SELECT 'current' AS batch, * EXCLUDE (modified_at) FROM roster_rows
    UNION ALL BY NAME
    SELECT 'legacy' AS batch, * EXCLUDE (digits),
           digits[1] AS year, digits[2] AS hcp_dedup, digits[3] AS npi
    FROM legacy
)
SELECT batch, file_path, row_no, nullif(COLUMNS(* EXCLUDE (batch, file_path, row_no)), '')
FROM appended
