-- uses: staged_entries valid_provider_numbers
WITH RECURSIVE clues AS (
    SELECT source_id, [valid_npi] AS clue
    FROM staged_entries JOIN valid_provider_numbers USING (npi)
    UNION
    SELECT source_id, [hcp_last_name, lower(clean_contact)]
    FROM staged_entries
    WHERE hcp_last_name <> '' AND contains(contact, '@')
), links AS (
    SELECT DISTINCT a.source_id AS known, b.source_id AS linked
    FROM clues AS a JOIN clues AS b USING (clue)
), reachable (source_id, known) AS (
    SELECT source_id, source_id FROM staged_entries
    UNION
    SELECT source_id, linked FROM reachable JOIN links USING (known)
)
SELECT source_id, min(known) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY source_id
