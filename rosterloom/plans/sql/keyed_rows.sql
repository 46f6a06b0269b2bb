-- Every row with a name, repeats included, with the keys and cleaned values that it gives.
-- uses: named_rows
SELECT *,
       sha256(source || source_id) AS profile_id,
       CASE WHEN coalesce(cme_name, cme_url, sponsor, topic, year) IS NOT NULL THEN
           coalesce(lower(sponsor), 'nan') || coalesce(lower(cme_name), 'nan')
           || coalesce(lower(topic), 'nan') || coalesce(year, 'None') END AS event_parts,
       sha256('oncology' || event_parts) AS event_id,
       sha256(source || source_id || event_id || lower(designation) || coalesce(year, 'None'))
           AS membership_id,
       [trim(lower(part), {white_space}) FOR part IN [city, state, country]] AS place,
       sha256(lower(affiliation) || coalesce(place[1], 'none') || coalesce(place[2], 'none')
              || coalesce(place[3], 'none')) AS affiliation_id,
       [trim(lower(item), {white_space}) FOR item IN string_split(specialization, ',')] AS items,
       [trim(item[if(starts_with(item, 'and '), 4, 1) : if(ends_with(item, ' and'), -4, -1)],
             {white_space}) FOR item IN items] AS specialties,
       nullif(trim(contact, {white_space}), '') AS clean_contact,
       nullif(trim(lower(credential), {white_space}), '') AS clean_credential,
       nullif(trim(lower(overview), {white_space}), '') AS clean_overview,
       nullif(trim(lower(cme_disclosure), {white_space}), '') AS clean_disclosure,
       CASE WHEN regexp_full_match(year, '[1-9][0-9]{3}') THEN year::INT END AS valid_year
FROM named_rows
