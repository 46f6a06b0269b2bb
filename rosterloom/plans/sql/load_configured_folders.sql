-- uses: series_keys
SELECT table_name, row_key, count(*) AS load_count
FROM series_keys
WHERE folder_path IS NOT NULL
GROUP BY ALL
