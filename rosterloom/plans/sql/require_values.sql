-- uses: keyed_rows
SELECT file_path, row_no, hcp_full_name, lower(designation) AS designation, event_id AS member_of
FROM keyed_rows
WHERE membership_id IS NOT NULL
