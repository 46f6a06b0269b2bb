-- uses: profile_table
SELECT source_id, p.hcp_first_name, p.hcp_last_name,
       string_agg(DISTINCT s.source, '|' ORDER BY s.source) FILTER (s.source <> 'cme')
           AS other_sources,
       min(created_at) FILTER (s.source <> 'cme') AS known_since,
       count(*) FILTER (s.source = 'cme') > 0 AS already_loaded
FROM profile_table AS p JOIN stored_profiles AS s USING (source_id)
GROUP BY source_id, p.hcp_first_name, p.hcp_last_name
HAVING other_sources IS NOT NULL
