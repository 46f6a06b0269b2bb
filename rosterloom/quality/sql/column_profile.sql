WITH cells AS (
    SELECT column_name, nullif(cell, '') AS cell, count(file_path) AS cell_rows
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN roster_rows AS r ON true)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (file_path, row_no, modified_at)))
    )
    GROUP BY ALL
)
SELECT column_name,
       sum(if(cell IS NULL, cell_rows, 0))::BIGINT AS missing_rows,
       sum(if(trim(cell, {white_space}) = '', cell_rows, 0))::BIGINT AS blank_rows,
       sum(if(trim(cell, {white_space}) NOT IN ('', cell), cell_rows, 0))::BIGINT AS padded_rows,
       count(cell) AS distinct_values,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY cell_rows DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(if(cell IS NULL, 0, cell_rows)) AS top_rows
FROM cells
GROUP BY column_name
