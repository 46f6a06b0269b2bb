-- uses: conformed_rows
SELECT file_path, row_no, cme_name, cme_url, sponsor, topic, year FROM conformed_rows
