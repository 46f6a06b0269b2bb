-- The keys that each monthly load and each configured load builds and does not refuse.
-- uses: keyed_rows
WITH loaded AS (
    SELECT r.*, 'cme' AS source_name, 'oncology' AS area, NULL::VARCHAR AS folder_path,
           timezone('UTC', date_trunc('month', timezone('UTC', modified_at)) + INTERVAL 1 MONTH)
               AS month_end
    FROM keyed_rows AS r
    UNION ALL
    SELECT r.*, source_name, therapeutic_area, folder_path, NULL
    FROM keyed_rows AS r JOIN (SELECT DISTINCT * FROM load_configs)
      ON folder_path || '/' = regexp_replace(file_path, '[^/]*$', '')
), offered AS (
    SELECT *, sha256(lower(area) || event_parts) AS member_of,
           lower(source_name) || source_id AS lowered, source_name || source_id AS as_written
    FROM loaded
), keyed AS (
    SELECT *, unnest([
        ['continuing_medical_education', member_of],
        ['hcp_profile', sha256(lowered)],
        ['affiliation_master', affiliation_id],
        ['hcp_membership_and_committee',
         sha256(lowered || member_of || lower(designation) || coalesce(year, 'None'))],
        ['hcp_affiliation', sha256(lowered || coalesce(affiliation_id, 'nan'))],
        ['hcp_contact', CASE WHEN contact IS NOT NULL THEN
            sha256(as_written || 'email' || coalesce(clean_contact, 'None')) END],
        ['hcp_credential', CASE WHEN credential IS NOT NULL THEN
            sha256(as_written || coalesce(clean_credential, 'none')) END],
        ['hcp_add_features', CASE WHEN overview IS NOT NULL THEN
            sha256(as_written || coalesce(clean_overview, 'none')
                   || coalesce(clean_disclosure, 'none')) END]
    ] || [['hcp_specialization', sha256(as_written || specialty)]
          FOR specialty IN coalesce(specialties, []) IF specialty <> '']) AS target
    FROM offered
)
SELECT month_end, folder_path, target[1] AS table_name, target[2] AS row_key,
       CASE target[1]
           WHEN 'continuing_medical_education' THEN first(cme_url ORDER BY file_path, row_no)
           WHEN 'affiliation_master' THEN first(affiliation ORDER BY file_path, row_no)
           WHEN 'hcp_profile' THEN
               first(source_url ORDER BY file_path, row_no) FILTER (source_url IS NOT NULL)
       END AS kept_value
FROM keyed
WHERE target[2] IS NOT NULL
GROUP BY month_end, folder_path, source_name, area, target
HAVING target[1] <> 'continuing_medical_education'
    OR first(coalesce(length(sponsor), 0) <= 255 AND length(area) <= 255
             AND (year IS NULL OR valid_year IS NOT NULL) ORDER BY file_path, row_no)
