-- uses: row_occurrences
SELECT file_path, count(*) AS total_rows,
       count(*) FILTER (occurrence IS NULL) AS blank_rows,
       count(*) FILTER (occurrence > 1 AND first_file = file_path) AS repeated_in_file,
       count(*) FILTER (first_file <> file_path) AS repeated_elsewhere,
       count(*) FILTER (occurrence = 1 AND o.hcp_full_name IS NULL) AS nameless_rows,
       count(*) FILTER (occurrence = 1 AND o.hcp_full_name IS NOT NULL) AS accepted_rows
FROM roster_rows LEFT JOIN row_occurrences AS o USING (file_path, row_no)
GROUP BY file_path
