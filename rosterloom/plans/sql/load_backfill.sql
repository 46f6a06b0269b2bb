-- uses: series_keys store_tables
SELECT table_name, row_key,
       if(insert_only, first(kept_value ORDER BY month_end), last(kept_value ORDER BY month_end))
           AS kept_value,
       min(month_end) AS created_at,
       if(insert_only, min(month_end), max(month_end)) AS updated_at
FROM series_keys JOIN store_tables USING (table_name)
WHERE month_end IS NOT NULL
GROUP BY table_name, row_key, insert_only
