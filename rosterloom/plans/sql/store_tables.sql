-- The nine tables, with the number of columns that their builders give.
SELECT *, table_name = 'continuing_medical_education' AS insert_only
FROM (VALUES ('continuing_medical_education', 7), ('hcp_profile', 7), ('affiliation_master', 6),
             ('hcp_membership_and_committee', 8), ('hcp_affiliation', 6), ('hcp_specialization', 5),
             ('hcp_contact', 6), ('hcp_credential', 5), ('hcp_add_features', 6))
     AS listed (table_name, column_count)
