-- Every key that each row with a name gives, by today's rules and by the older ones.
-- uses: keyed_rows conformed_rows
WITH versions AS (
    SELECT file_path, row_no, false AS is_old, dedup_id, year, specialties FROM keyed_rows
    UNION ALL
    SELECT file_path, row_no, true, typed.dedup_id, typed.year,
           [if(starts_with(item, 'and ') OR ends_with(item, ' and'),
               trim(replace(item, 'and', ''), {white_space}), item) FOR item IN items]
    FROM keyed_rows JOIN conformed_rows AS typed USING (file_path, row_no)
), parts AS (
    SELECT versions.*, keyed_rows.* EXCLUDE (file_path, row_no, dedup_id, year, specialties),
           'cme' || sha256(hcp_first_name || coalesce(hcp_middle_name, 'None') || hcp_last_name
                           || coalesce(lower(versions.dedup_id), 'nan')) AS person,
           CASE WHEN event_id IS NOT NULL THEN
               sha256('oncology' || coalesce(lower(sponsor), 'nan')
                      || coalesce(lower(cme_name), 'nan') || coalesce(lower(topic), 'nan')
                      || coalesce(versions.year, 'None')) END AS event
    FROM versions JOIN keyed_rows USING (file_path, row_no)
), listed AS (
    SELECT file_path, row_no, is_old,
           ['continuing_medical_education', 'hcp_profile', 'affiliation_master',
            'hcp_membership_and_committee', 'hcp_affiliation', 'hcp_contact', 'hcp_credential',
            'hcp_add_features'] AS names,
           [event, sha256(person), affiliation_id,
            sha256(person || event || lower(designation) || coalesce(year, 'None')),
            sha256(person || coalesce(affiliation_id, 'nan')),
            if(contact IS NULL, NULL, sha256(person || 'email' || coalesce(clean_contact, 'None'))),
            if(credential IS NULL, NULL, sha256(person || coalesce(clean_credential, 'none'))),
            if(overview IS NULL, NULL, sha256(person || coalesce(clean_overview, 'none')
                                              || coalesce(clean_disclosure, 'none')))]
           || [sha256(person || nullif(item, '')) FOR item IN coalesce(specialties, [])] AS keys
    FROM parts
)
SELECT file_path, row_no, is_old, place,
       coalesce(names[place], 'hcp_specialization') AS table_name, keys[place] AS row_key
FROM (SELECT *, generate_subscripts(keys, 1) AS place FROM listed)
WHERE row_key IS NOT NULL
