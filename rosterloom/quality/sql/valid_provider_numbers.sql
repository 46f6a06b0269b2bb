-- Each well-formed npi cell with its ten digits.
WITH cleaned AS (
    SELECT DISTINCT npi, regexp_replace(trim(npi, {white_space}), '\.0$', '') AS valid_npi
    FROM roster_rows
), weighted AS (
    SELECT *, [try_cast(reverse('80840' || valid_npi)[place] AS INT) * (2 - place % 2)
               FOR place IN range(1, 16)] AS terms
    FROM cleaned
    WHERE regexp_full_match(valid_npi, '[0-9]{10}')
)
SELECT npi, valid_npi FROM weighted
WHERE list_sum([term // 10 + term % 10 FOR term IN terms]) % 10 = 0
