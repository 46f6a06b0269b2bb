-- uses: membership_table event_facts staged_entries
WITH engagements AS (
    SELECT source_id, sponsor, count(DISTINCT member_of) AS event_count
    FROM membership_table JOIN event_facts USING (member_of)
    WHERE sponsor IS NOT NULL
    GROUP BY source_id, sponsor
), disclosures AS (
    SELECT DISTINCT source_id, lower(cme_disclosure) AS disclosure
    FROM staged_entries
    WHERE clean_disclosure IS NOT NULL
)
SELECT source_id, sponsor, event_count,
       event_count / sum(event_count) OVER (PARTITION BY source_id) AS event_share,
       CASE bool_or(contains(disclosure, sponsor))
           WHEN true THEN 'names_sponsor' WHEN false THEN 'silent' ELSE 'no_disclosure'
       END AS disclosure_status
FROM engagements LEFT JOIN disclosures USING (source_id)
GROUP BY source_id, sponsor, event_count
