WITH taught AS (
    SELECT hcp_profile_transaction_id AS person, try_cast(year AS INT) AS taught_in,
           min(taught_in) OVER (PARTITION BY person) AS cohort_year
    FROM stored_memberships
    WHERE hcp_profile_transaction_id IS NOT NULL AND regexp_full_match(year, '[1-9][0-9]{3}')
), cohorts AS (
    SELECT cohort_year, count(DISTINCT person) AS cohort_size FROM taught GROUP BY cohort_year
)
SELECT cohort_year, taught_in - cohort_year AS years_since, count(DISTINCT person) AS active_people,
       cohort_size, active_people / cohort_size AS retention
FROM taught JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, years_since, cohort_size
