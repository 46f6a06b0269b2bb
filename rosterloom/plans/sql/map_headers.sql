SELECT file_path, row_no, modified_at, hcp_full_name, hcp_dedup AS dedup_id, credential,
       specialty AS specialization, institution AS affiliation, city, state, country,
       role AS designation, topic, cme_name, year, sponsor, disclosures AS cme_disclosure,
       source_link AS cme_url, email AS contact, bio AS overview, npi,
       source_for_hcp_affliation_or_bio AS source_url,
       notes, prof_or_assoc_prof_etc, completed_by, source_link_for_hcp_affiliation_and_bio
FROM roster_rows
