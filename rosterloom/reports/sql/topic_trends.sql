-- uses: membership_table event_facts
WITH taught AS (
    SELECT *, min(event_year) OVER (PARTITION BY topic, source_id) AS debut
    FROM event_facts LEFT JOIN membership_table USING (member_of)
    WHERE topic IS NOT NULL AND event_year IS NOT NULL
), yearly AS (
    SELECT topic, event_year, count(DISTINCT member_of) AS event_count,
           count(DISTINCT source_id) AS people_count,
           count(DISTINCT source_id) FILTER (debut = event_year) AS new_people
    FROM taught
    GROUP BY topic, event_year
)
SELECT y.topic, y.event_year, y.event_count,
       y.event_count / sum(y.event_count) OVER (PARTITION BY y.event_year) AS year_share,
       y.event_count - coalesce(previous.event_count, 0) AS event_change,
       y.people_count, y.new_people
FROM yearly AS y
LEFT JOIN yearly AS previous ON previous.topic = y.topic AND previous.event_year = y.event_year - 1
