-- uses: teaching_edges
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.person AS host, b.person AS guest
    FROM teaching_edges AS a JOIN teaching_edges AS b USING (event)
), reached (person, hops, introduced_by) USING KEY (person) AS (
    SELECT person, 0, NULL::VARCHAR
    FROM teaching_edges
    WHERE event = (SELECT event FROM teaching_edges GROUP BY event
                   ORDER BY count(*) DESC, event LIMIT 1)
    UNION ALL
    SELECT guest, hops + 1, min(host)
    FROM reached JOIN neighbours ON person = host
    WHERE guest NOT IN (SELECT person FROM recurring.reached)
    GROUP BY guest, hops
)
SELECT person AS profile_id, hops, introduced_by
FROM (SELECT DISTINCT person FROM teaching_edges) LEFT JOIN reached USING (person)
