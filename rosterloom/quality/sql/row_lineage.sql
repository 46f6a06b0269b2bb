-- uses: row_keys
SELECT table_name, row_key, file_path, min(row_no) AS first_row_no,
       count(DISTINCT row_no) AS row_count,
       count(*) OVER (PARTITION BY table_name, row_key) AS file_count
FROM row_keys
WHERE NOT is_old
GROUP BY table_name, row_key, file_path
