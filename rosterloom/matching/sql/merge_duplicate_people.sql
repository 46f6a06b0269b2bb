-- uses: person_clusters identify_people membership_table
WITH survivors AS (
    SELECT source_id,
           first_value(source_id) OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, source_id)
               AS survivor_id
    FROM person_clusters JOIN identify_people USING (source_id)
    GROUP BY source_id, cluster_id
)
SELECT survivor_id AS source_id, member_of, designation, year,
       sha256('cme' || survivor_id) AS hcp_profile_transaction_id,
       sha256('cme' || survivor_id || member_of || designation || coalesce(year, 'None'))
           AS transaction_id,
       count(*) AS merged_rows
FROM membership_table JOIN survivors USING (source_id)
GROUP BY survivor_id, member_of, designation, year
