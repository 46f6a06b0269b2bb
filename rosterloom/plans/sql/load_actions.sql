-- What a load does with each built or stored key.
-- uses: built_keys stored_keys store_tables
SELECT table_name, row_key, created_at, updated_at, held.row_key IS NOT NULL AS was_stored,
       CASE WHEN refused THEN 'refuse'
            WHEN refused IS NULL THEN 'keep'
            WHEN NOT was_stored THEN 'insert'
            WHEN insert_only THEN 'skip'
            ELSE 'update' END AS action
FROM built_keys FULL JOIN stored_keys AS held USING (table_name, row_key)
JOIN store_tables USING (table_name)
