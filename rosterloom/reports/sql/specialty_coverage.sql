-- uses: specialization_table affiliation_table institution_table
WITH placed AS (
    SELECT country, state, specialization, source_id, affiliation_id,
           count(DISTINCT source_id) OVER (PARTITION BY country, state) AS region_people
    FROM specialization_table
    JOIN affiliation_table USING (source_id)
    JOIN institution_table USING (affiliation_id)
)
SELECT country, state, specialization, count(DISTINCT source_id) AS people_count,
       count(DISTINCT affiliation_id) AS institution_count,
       people_count / region_people AS region_share
FROM placed
GROUP BY country, state, specialization, region_people
