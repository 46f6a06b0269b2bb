-- uses: teaching_edges
WITH edges AS (SELECT *, count(*) OVER (PARTITION BY person) AS events FROM teaching_edges)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS shared_events,
       a.events AS events_a, b.events AS events_b
FROM edges AS a JOIN edges AS b ON a.event = b.event AND a.person < b.person
GROUP BY ALL
HAVING count(*) > 1
