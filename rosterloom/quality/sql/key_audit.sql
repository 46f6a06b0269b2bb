-- uses: identify_people built_keys store_tables
SELECT 'staged' AS table_name, count(*) AS row_count, 24 AS column_count,
       count(DISTINCT source_id) AS distinct_keys
FROM identify_people
UNION ALL
SELECT table_name, count(row_key), column_count, count(DISTINCT row_key)
FROM store_tables LEFT JOIN built_keys USING (table_name)
GROUP BY table_name, column_count
