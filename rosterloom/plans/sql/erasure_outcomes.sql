-- The rows of two days without an erasure, with what an erasure between the days does to each.
-- uses: loaded_in_turn
WITH requests AS (
    SELECT source_id FROM unpacked_rows
    WHERE delivery = 'delivery_files' AND table_name = 'hcp_profile'
), judged AS (
    SELECT *, coalesce(source_id IN (FROM requests), false) AS is_listed FROM loaded_in_turn
), earlier AS (
    FROM judged WHERE trial = 'one day'
), decided AS (
    SELECT table_name, row_key, later.created_at,
           if(later.is_listed, earlier.updated_at, later.updated_at) AS updated_at,
           CASE WHEN earlier.is_listed THEN 'erased'
                WHEN later.is_listed AND earlier.trial IS NULL THEN 'withheld'
                ELSE 'kept' END AS outcome
    FROM judged AS later LEFT JOIN earlier USING (table_name, row_key)
    WHERE later.trial = 'two days'
)
SELECT table_name, row_key, outcome, if(outcome = 'kept', created_at, NULL) AS created_at,
       if(outcome = 'kept', updated_at, NULL) AS updated_at
FROM decided
