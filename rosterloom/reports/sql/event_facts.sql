-- uses: event_table
SELECT transaction_id AS member_of,
       nullif(trim(sponsor, {white_space}), '') AS sponsor,
       nullif(trim(topic, {white_space}), '') AS topic,
       CASE WHEN regexp_full_match(year, '[1-9][0-9]{3}') THEN year::INT END AS event_year
FROM event_table
