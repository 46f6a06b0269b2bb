-- The rows that each trial leaves if its loads run one after another, and which loads wrote them.
-- uses: digested_rows trial_loads store_tables
WITH delivered AS (
    SELECT *, 'roster_rows' AS delivery FROM digested_rows WHERE is_built
    UNION ALL BY NAME FROM unpacked_rows
), offered AS (
    SELECT * FROM digested_rows, (SELECT DISTINCT trial FROM trial_loads) WHERE NOT is_built
    UNION ALL BY NAME SELECT * FROM delivered JOIN trial_loads USING (delivery)
), written AS (
    SELECT *, row_number() OVER (PARTITION BY trial, table_name, row_key
                                 ORDER BY run_time NULLS FIRST) AS turn
    FROM offered JOIN store_tables USING (table_name)
    QUALIFY turn = 1 OR NOT insert_only
)
SELECT trial, table_name, row_key, list(delivery) AS writers,
       last(source_id ORDER BY turn) AS source_id,
       last(kept_value ORDER BY turn) AS kept_value,
       last(row_digest ORDER BY turn) AS row_digest,
       first(coalesce(run_time, created_at) ORDER BY turn) AS created_at,
       last(coalesce(run_time, updated_at) ORDER BY turn) AS updated_at
FROM written
GROUP BY trial, table_name, row_key
