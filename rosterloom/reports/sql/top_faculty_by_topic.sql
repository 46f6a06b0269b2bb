-- uses: membership_table event_facts profile_table
WITH activity AS (
    SELECT topic, source_id, count(DISTINCT member_of) AS event_count,
           count(DISTINCT member_of) FILTER (contains(designation, 'chair')) AS chaired_count
    FROM membership_table JOIN event_facts USING (member_of)
    WHERE topic IS NOT NULL
    GROUP BY topic, source_id
)
SELECT topic,
       row_number() OVER (PARTITION BY topic
                          ORDER BY event_count DESC, chaired_count DESC, source_id)::INT
           AS position,
       source_id, hcp_first_name, hcp_last_name, event_count, chaired_count
FROM activity JOIN profile_table USING (source_id)
QUALIFY position <= 10
