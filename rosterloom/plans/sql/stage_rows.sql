-- uses: row_occurrences
SELECT * EXCLUDE (occurrence, first_file) FROM row_occurrences WHERE occurrence = 1
