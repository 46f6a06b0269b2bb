-- uses: load_actions store_tables
SELECT table_name,
       count(*) FILTER (action <> 'keep') AS built_rows,
       count(*) FILTER (action = 'insert') AS inserted_rows,
       count(*) FILTER (action = 'update') AS updated_rows,
       count(*) FILTER (action = 'skip') AS skipped_rows,
       count(*) FILTER (action = 'refuse') AS refused_rows,
       count(*) FILTER (was_stored OR action = 'insert') AS stored_rows,
       'success' AS status
FROM store_tables LEFT JOIN load_actions USING (table_name)
GROUP BY table_name
