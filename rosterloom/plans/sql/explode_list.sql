-- uses: specialty_lists
SELECT file_path, row_no, (generate_subscripts(listed, 1) - 1)::INT AS item_no,
       unnest(listed) AS item
FROM specialty_lists
