-- uses: staged_entries
SELECT cme_name, cme_url, lower(sponsor) AS sponsor, lower(topic) AS topic, year,
       'oncology' AS therapeutic_area, event_id AS transaction_id
FROM staged_entries
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_path, row_no) = 1
