-- uses: specialty_lists
SELECT * EXCLUDE (listed), len(listed)::INT AS item_count, array_to_string(listed, '|') AS items
FROM specialty_lists
