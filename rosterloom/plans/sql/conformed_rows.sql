-- uses: map_headers
SELECT file_path, row_no, modified_at,
       nullif(COLUMNS(* EXCLUDE (file_path, row_no, modified_at, notes, prof_or_assoc_prof_etc,
                                 completed_by, source_link_for_hcp_affiliation_and_bio)), '')
FROM map_headers
