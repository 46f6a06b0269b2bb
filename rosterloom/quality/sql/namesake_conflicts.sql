-- uses: staged_entries valid_provider_numbers
SELECT source_id, valid_npi AS npi,
       count(*) OVER (PARTITION BY source_id, valid_npi) AS row_count,
       count(DISTINCT valid_npi) OVER (PARTITION BY source_id) AS npi_count,
       file_path, row_no, hcp_full_name, affiliation
FROM staged_entries JOIN valid_provider_numbers USING (npi)
QUALIFY npi_count > 1
    AND row_number() OVER (PARTITION BY source_id, valid_npi ORDER BY file_path, row_no) = 1
