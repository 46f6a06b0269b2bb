SELECT * EXCLUDE (notes, prof_or_assoc_prof_etc, completed_by,
                  source_link_for_hcp_affiliation_and_bio)
FROM roster_rows
