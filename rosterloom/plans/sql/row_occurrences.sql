-- Every non-blank row, numbered among the rows with the same cells.
-- uses: drop_blank_rows
SELECT *, row_number() OVER copies AS occurrence, first_value(file_path) OVER copies AS first_file
FROM drop_blank_rows
WINDOW copies AS (
    PARTITION BY hcp_full_name, dedup_id, credential, specialization, affiliation, city, state,
                 country, designation, topic, cme_name, year, sponsor, cme_disclosure, cme_url,
                 contact, overview, npi, source_url
    ORDER BY file_path, row_no
)
