-- uses: staged_entries
WITH yearly AS (
    SELECT source_id, valid_year, affiliation_id
    FROM staged_entries
    WHERE affiliation IS NOT NULL AND valid_year IS NOT NULL
    GROUP BY source_id, valid_year, affiliation_id
    QUALIFY row_number() OVER (PARTITION BY source_id, valid_year
                               ORDER BY count(*) DESC, affiliation_id) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY valid_year)
              - row_number() OVER (PARTITION BY source_id, affiliation_id ORDER BY valid_year)
              AS run
    FROM yearly
), spells AS (
    SELECT source_id, min(valid_year) AS first_year, max(valid_year) AS last_year, affiliation_id
    FROM runs
    GROUP BY source_id, affiliation_id, run
)
SELECT *, lag(affiliation_id) OVER career AS previous_affiliation_id,
       lead(first_year) OVER career IS NULL AS is_latest
FROM spells
WINDOW career AS (PARTITION BY source_id ORDER BY first_year)
