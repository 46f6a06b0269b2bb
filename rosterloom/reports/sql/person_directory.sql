-- uses: profile_table specialization_table credential_table contact_table affiliation_table
-- uses: institution_table membership_table event_facts biography_table
SELECT source_id, hcp_first_name, hcp_middle_name, hcp_last_name,
       (SELECT string_agg(DISTINCT specialization, '|' ORDER BY specialization)
        FROM specialization_table WHERE source_id = p.source_id) AS specialties,
       (SELECT string_agg(DISTINCT credential, '|' ORDER BY credential)
        FROM credential_table WHERE source_id = p.source_id) AS credentials,
       (SELECT string_agg(DISTINCT contact, '|' ORDER BY contact)
        FROM contact_table WHERE source_id = p.source_id) AS emails,
       (SELECT string_agg(DISTINCT affiliation, '|' ORDER BY affiliation)
        FROM affiliation_table JOIN institution_table USING (affiliation_id)
        WHERE source_id = p.source_id) AS institutions,
       (SELECT count(DISTINCT member_of)
        FROM membership_table WHERE source_id = p.source_id) AS event_count,
       (SELECT max(event_year)
        FROM membership_table JOIN event_facts USING (member_of)
        WHERE source_id = p.source_id) AS latest_year,
       (SELECT first(overview ORDER BY length(overview) DESC NULLS LAST, overview)
        FROM biography_table WHERE source_id = p.source_id) AS biography
FROM profile_table AS p
