-- uses: staged_entries
WITH batch AS (
    SELECT event_id AS transaction_id, count(*) AS batch_rows
    FROM (SELECT DISTINCT event_id, cme_name, cme_url, sponsor, topic, year FROM staged_entries)
    WHERE event_id IS NOT NULL
    GROUP BY event_id
)
SELECT transaction_id, 'repeated_key' AS violation, batch_rows FROM batch WHERE batch_rows > 1
UNION ALL
SELECT transaction_id, 'key_exists', batch_rows
FROM batch SEMI JOIN stored_events USING (transaction_id)
