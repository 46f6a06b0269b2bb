-- uses: row_keys stage_rows
SELECT table_name, older.row_key AS old_key, newer.row_key AS new_key,
       count(DISTINCT (file_path, row_no)) AS row_count,
       count(*) OVER (PARTITION BY table_name, newer.row_key) > 1 AS is_merged
FROM (FROM row_keys WHERE is_old) AS older
JOIN (FROM row_keys WHERE NOT is_old) AS newer USING (file_path, row_no, place, table_name)
SEMI JOIN stage_rows USING (file_path, row_no)
GROUP BY table_name, older.row_key, newer.row_key
QUALIFY old_key <> new_key
