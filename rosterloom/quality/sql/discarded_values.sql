-- uses: staged_entries event_table profile_table institution_table
WITH offered AS (
    SELECT 'cme_url' AS column_name, event_id AS row_key, e.cme_url AS discarded_value,
           kept.cme_url AS kept_value
    FROM staged_entries AS e JOIN event_table AS kept ON event_id = transaction_id
    UNION ALL
    SELECT 'source_url', profile_id, e.source_url, kept.source_url
    FROM staged_entries AS e JOIN profile_table AS kept ON profile_id = transaction_id
    UNION ALL
    SELECT 'affiliation', affiliation_id, e.affiliation, kept.affiliation
    FROM staged_entries AS e JOIN institution_table AS kept USING (affiliation_id)
)
SELECT *, count(*) AS row_count
FROM offered
WHERE discarded_value IS NOT NULL AND discarded_value IS DISTINCT FROM kept_value
GROUP BY ALL
