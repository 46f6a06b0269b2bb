-- uses: teaching_edges
WITH RECURSIVE arcs AS (
    SELECT 'person' AS node_kind, person AS node_id, 'event' AS to_kind, event AS to_id
    FROM teaching_edges
    UNION ALL
    SELECT 'event', event, 'person', person FROM teaching_edges
), nodes AS (
    SELECT node_kind, node_id, count(*) AS degree FROM arcs GROUP BY node_kind, node_id
), scores (step, node_kind, node_id, score) AS (
    SELECT 0, node_kind, node_id, 1::DOUBLE FROM nodes
    UNION ALL
    SELECT step + 1, to_kind, to_id, 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN nodes USING (node_kind, node_id) JOIN arcs USING (node_kind, node_id)
    WHERE step < 20
    GROUP BY step, to_kind, to_id
)
SELECT node_kind, node_id, degree, score
FROM nodes JOIN scores USING (node_kind, node_id)
WHERE step = 20
