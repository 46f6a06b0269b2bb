-- uses: event_table membership_table
WITH events AS (
    SELECT transaction_id, cme_name,
           (SELECT count(*) FROM membership_table WHERE member_of = e.transaction_id)
               AS membership_count,
           [nullif(translate(part, {white_space}, ''), '')
            FOR part IN [lower(cme_name), sponsor, year]] AS gist
    FROM event_table AS e
)
SELECT transaction_id, cme_name, membership_count,
       first_value(transaction_id) OVER (PARTITION BY gist
                                         ORDER BY membership_count DESC, transaction_id)
           AS survivor_id,
       count(*) OVER (PARTITION BY gist) AS group_size
FROM events
WHERE gist[1] IS NOT NULL
QUALIFY group_size > 1
