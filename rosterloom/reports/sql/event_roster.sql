-- uses: membership_table profile_table event_table
SELECT m.transaction_id AS membership_id, m.source_id, hcp_first_name, hcp_middle_name,
       hcp_last_name, designation, member_of AS event_id, cme_name, sponsor, topic, e.year, cme_url,
       count(DISTINCT m.source_id) OVER (PARTITION BY member_of) AS faculty_size
FROM membership_table AS m
JOIN profile_table AS p ON hcp_profile_transaction_id = p.transaction_id
JOIN event_table AS e ON member_of = e.transaction_id
