-- uses: membership_table event_facts
SELECT CASE grouping(sponsor, event_year)
           WHEN 0 THEN 'sponsor_year' WHEN 1 THEN 'sponsor' ELSE 'total' END AS level,
       sponsor, event_year, count(DISTINCT member_of) AS event_count,
       count(transaction_id) AS membership_count, count(DISTINCT source_id) AS people_count
FROM event_facts LEFT JOIN membership_table USING (member_of)
GROUP BY ROLLUP (sponsor, event_year)
