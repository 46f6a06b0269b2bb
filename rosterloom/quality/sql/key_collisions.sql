-- uses: staged_entries
WITH recipes AS (
    SELECT 'person' AS key_kind, source_id AS row_key,
           [hcp_first_name, hcp_middle_name, hcp_last_name, lower(dedup_id)] AS parts
    FROM staged_entries
    UNION ALL
    SELECT 'event', event_id, [lower(sponsor), lower(cme_name), lower(topic), year]
    FROM staged_entries
    UNION ALL
    SELECT 'institution', affiliation_id, [lower(affiliation)] || place FROM staged_entries
)
SELECT key_kind, row_key, count(DISTINCT parts) AS variant_count, count(*) AS row_count
FROM recipes
WHERE row_key IS NOT NULL
GROUP BY key_kind, row_key
HAVING variant_count > 1
