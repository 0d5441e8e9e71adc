-- Per master column: changes the staged batch would make, and how many fill a NULL.
WITH batch AS (SELECT DISTINCT adrc_long_id, NULLIF(ad_disease_modifying, '') AS ad_disease_modifying, NULLIF(ad_symptomatic, '') AS ad_symptomatic, NULLIF(demographic_language_caregiver, '') AS demographic_language_caregiver, NULLIF(demographic_language_testing, '') AS demographic_language_testing, NULLIF(demographic_marital_status_combo, '') AS demographic_marital_status_combo, NULLIF(demographic_sex_at_birth, '') AS demographic_sex_at_birth, dob, NULLIF(education_highest, '') AS education_highest, demographic_race, NULLIF(ms_cancer, '') AS ms_cancer, NULLIF(ms_diabetes_insulindep, '') AS ms_diabetes_insulindep, NULLIF(ms_headtraum_wloss, '') AS ms_headtraum_wloss, NULLIF(ms_psychiatric_dx, '') AS ms_psychiatric_dx, NULLIF(ms_stroke, '') AS ms_stroke, NULLIF(subject_occupation, '') AS subject_occupation, NULLIF(veteran, '') AS veteran, NULLIF(demographic_gender, '') AS demographic_gender, education_level, mmse, lst_drs, NULLIF(lst_moca, '') AS lst_moca, NULLIF(contact_memory_prob, '') AS contact_memory_prob, NULLIF(referral_source_combo, '') AS referral_source_combo, NULLIF(referral_comments, '') AS referral_comments, NULLIF(relationship_with_subject, '') AS relationship_with_subject, visit_date, yr_in_study, c1_visit_date, cdrglob, NULLIF(naccid, '') AS naccid, NULLIF(subject_status_adrc_xfer_name, '') AS subject_status_adrc_xfer_name, NULLIF(subject_status_adrc_xfer, '') AS subject_status_adrc_xfer, NULLIF(demographic_language_1, '') AS demographic_language_1, NULLIF(demographic_language_1_degree, '') AS demographic_language_1_degree, NULLIF(demographic_language_2, '') AS demographic_language_2, NULLIF(demographic_language_2_degree, '') AS demographic_language_2_degree, NULLIF(demographic_language_3, '') AS demographic_language_3, NULLIF(demographic_language_3_degree, '') AS demographic_language_3_degree, moca_mis, NULLIF(ms_famhxad, '') AS ms_famhxad FROM staged_subjects),
changes AS (
SELECT m.id, m.adrc_long_id, 'demographic_language_caregiver' AS column_name, CAST(m.demographic_language_caregiver AS VARCHAR) AS old_value, CAST(b.demographic_language_caregiver AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_caregiver IS NOT NULL AND b.demographic_language_caregiver IS DISTINCT FROM m.demographic_language_caregiver
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_language_testing' AS column_name, CAST(m.demographic_language_testing AS VARCHAR) AS old_value, CAST(b.demographic_language_testing AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_testing IS NOT NULL AND b.demographic_language_testing IS DISTINCT FROM m.demographic_language_testing
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_marital_status_combo' AS column_name, CAST(m.demographic_marital_status_combo AS VARCHAR) AS old_value, CAST(b.demographic_marital_status_combo AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_marital_status_combo IS NOT NULL AND b.demographic_marital_status_combo IS DISTINCT FROM m.demographic_marital_status_combo
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_sex_at_birth' AS column_name, CAST(m.demographic_sex_at_birth AS VARCHAR) AS old_value, CAST(b.demographic_sex_at_birth AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_sex_at_birth IS NOT NULL AND b.demographic_sex_at_birth IS DISTINCT FROM m.demographic_sex_at_birth
UNION ALL
SELECT m.id, m.adrc_long_id, 'dob' AS column_name, strftime(m.dob, '%Y-%m-%d') AS old_value, strftime(b.dob, '%Y-%m-%d') AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.dob IS NOT NULL AND b.dob IS DISTINCT FROM m.dob
UNION ALL
SELECT m.id, m.adrc_long_id, 'education_highest' AS column_name, CAST(m.education_highest AS VARCHAR) AS old_value, CAST(b.education_highest AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.education_highest IS NOT NULL AND b.education_highest IS DISTINCT FROM m.education_highest
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_race' AS column_name, CASE WHEN m.demographic_race IS NULL THEN NULL ELSE '{' || array_to_string(m.demographic_race, ',') || '}' END AS old_value, CASE WHEN b.demographic_race IS NULL THEN NULL ELSE '{' || array_to_string(b.demographic_race, ',') || '}' END AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_race IS NOT NULL AND b.demographic_race IS DISTINCT FROM m.demographic_race
UNION ALL
SELECT m.id, m.adrc_long_id, 'subject_occupation' AS column_name, CAST(m.subject_occupation AS VARCHAR) AS old_value, CAST(b.subject_occupation AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.subject_occupation IS NOT NULL AND b.subject_occupation IS DISTINCT FROM m.subject_occupation
UNION ALL
SELECT m.id, m.adrc_long_id, 'veteran' AS column_name, CAST(m.veteran AS VARCHAR) AS old_value, CAST(b.veteran AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.veteran IS NOT NULL AND b.veteran IS DISTINCT FROM m.veteran
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_gender' AS column_name, CAST(m.demographic_gender AS VARCHAR) AS old_value, CAST(b.demographic_gender AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_gender IS NOT NULL AND b.demographic_gender IS DISTINCT FROM m.demographic_gender
UNION ALL
SELECT m.id, m.adrc_long_id, 'education_level' AS column_name, CAST(m.education_level AS VARCHAR) AS old_value, CAST(b.education_level AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.education_level IS NOT NULL AND b.education_level IS DISTINCT FROM m.education_level
UNION ALL
SELECT m.id, m.adrc_long_id, 'mmse' AS column_name, CAST(m.mmse AS VARCHAR) AS old_value, CAST(b.mmse AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.mmse IS NOT NULL AND b.mmse IS DISTINCT FROM m.mmse
UNION ALL
SELECT m.id, m.adrc_long_id, 'lst_moca' AS column_name, CAST(m.lst_moca AS VARCHAR) AS old_value, CAST(b.lst_moca AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.lst_moca IS NOT NULL AND b.lst_moca IS DISTINCT FROM m.lst_moca
UNION ALL
SELECT m.id, m.adrc_long_id, 'lst_drs' AS column_name, CAST(m.lst_drs AS VARCHAR) AS old_value, CAST(b.lst_drs AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.lst_drs IS NOT NULL AND b.lst_drs IS DISTINCT FROM m.lst_drs
UNION ALL
SELECT m.id, m.adrc_long_id, 'naccid' AS column_name, CAST(m.naccid AS VARCHAR) AS old_value, CAST(b.naccid AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.naccid IS NOT NULL AND b.naccid IS DISTINCT FROM m.naccid
UNION ALL
SELECT m.id, m.adrc_long_id, 'subject_status_adrc_xfer_name' AS column_name, CAST(m.subject_status_adrc_xfer_name AS VARCHAR) AS old_value, CAST(b.subject_status_adrc_xfer_name AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.subject_status_adrc_xfer_name IS NOT NULL AND b.subject_status_adrc_xfer_name IS DISTINCT FROM m.subject_status_adrc_xfer_name
UNION ALL
SELECT m.id, m.adrc_long_id, 'subject_status_adrc_xfer' AS column_name, CAST(m.subject_status_adrc_xfer AS VARCHAR) AS old_value, CAST(b.subject_status_adrc_xfer AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.subject_status_adrc_xfer IS NOT NULL AND b.subject_status_adrc_xfer IS DISTINCT FROM m.subject_status_adrc_xfer
UNION ALL
SELECT m.id, m.adrc_long_id, 'cdrglob' AS column_name, CAST(m.cdrglob AS VARCHAR) AS old_value, CAST(b.cdrglob AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.cdrglob IS NOT NULL AND b.cdrglob IS DISTINCT FROM m.cdrglob
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_language_1' AS column_name, CAST(m.demographic_language_1 AS VARCHAR) AS old_value, CAST(b.demographic_language_1 AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_1 IS NOT NULL AND b.demographic_language_1 IS DISTINCT FROM m.demographic_language_1
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_language_1_degree' AS column_name, CAST(m.demographic_language_1_degree AS VARCHAR) AS old_value, CAST(b.demographic_language_1_degree AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_1_degree IS NOT NULL AND b.demographic_language_1_degree IS DISTINCT FROM m.demographic_language_1_degree
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_language_2' AS column_name, CAST(m.demographic_language_2 AS VARCHAR) AS old_value, CAST(b.demographic_language_2 AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_2 IS NOT NULL AND b.demographic_language_2 IS DISTINCT FROM m.demographic_language_2
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_language_2_degree' AS column_name, CAST(m.demographic_language_2_degree AS VARCHAR) AS old_value, CAST(b.demographic_language_2_degree AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_2_degree IS NOT NULL AND b.demographic_language_2_degree IS DISTINCT FROM m.demographic_language_2_degree
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_language_3' AS column_name, CAST(m.demographic_language_3 AS VARCHAR) AS old_value, CAST(b.demographic_language_3 AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_3 IS NOT NULL AND b.demographic_language_3 IS DISTINCT FROM m.demographic_language_3
UNION ALL
SELECT m.id, m.adrc_long_id, 'demographic_language_3_degree' AS column_name, CAST(m.demographic_language_3_degree AS VARCHAR) AS old_value, CAST(b.demographic_language_3_degree AS VARCHAR) AS new_value FROM tbl_subject m JOIN batch b ON m.adrc_long_id = b.adrc_long_id WHERE b.demographic_language_3_degree IS NOT NULL AND b.demographic_language_3_degree IS DISTINCT FROM m.demographic_language_3_degree
)
SELECT column_name, count(*)::BIGINT AS n_changes, count(*) FILTER (WHERE old_value IS NULL)::BIGINT AS n_filled FROM changes GROUP BY column_name
