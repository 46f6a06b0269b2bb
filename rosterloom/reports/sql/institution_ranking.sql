-- uses: institution_table affiliation_table membership_table
SELECT affiliation_id, affiliation, city, country,
       count(DISTINCT source_id) AS people_count, count(DISTINCT member_of) AS event_count,
       rank() OVER (PARTITION BY country ORDER BY event_count DESC) AS country_rank
FROM institution_table
LEFT JOIN affiliation_table USING (affiliation_id)
LEFT JOIN membership_table USING (source_id)
GROUP BY affiliation_id, affiliation, city, country
