-- uses: staged_entries
WITH clauses AS (
    SELECT file_path, row_no, source_id, valid_year,
           unnest(string_split(lower(cme_disclosure), ';')) AS clause
    FROM staged_entries
), ties AS (
    SELECT DISTINCT file_path, row_no, source_id, valid_year,
           trim(split_part(clause, ':', 1), {white_space}) AS relationship,
           trim(unnest(string_split(clause[instr(clause, ':') + 1 :], ',')), {white_space})
               AS company
    FROM clauses
    WHERE contains(clause, ':')
)
SELECT source_id, relationship, company, count(*) AS row_count,
       min(valid_year) AS first_year, max(valid_year) AS last_year
FROM ties
WHERE relationship <> '' AND company <> ''
GROUP BY ALL
