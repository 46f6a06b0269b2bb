-- uses: event_table
SELECT transaction_id, therapeutic_area, sponsor, cme_name, topic, e.year AS year_text,
       CASE WHEN regexp_full_match(e.year, '[1-9][0-9]{3}') THEN make_date(e.year::INT, 1, 1) END
           AS year,
       cme_url,
       nullif(concat_ws(',',
                        if(NOT regexp_full_match(e.year, '[1-9][0-9]{3}'), 'bad_year', NULL),
                        if(length(sponsor) > 255, 'sponsor_too_long', NULL)), '')
           AS violation
FROM event_table AS e
