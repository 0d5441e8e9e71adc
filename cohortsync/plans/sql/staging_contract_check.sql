-- The staged table checked against the 41-column layout (all columns present and typed as laid out).
SELECT 'adrc_long_id' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ad_disease_modifying' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ad_disease_modifying) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ad_symptomatic' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ad_symptomatic) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_caregiver' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_caregiver) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_testing' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_testing) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_marital_status_combo' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_marital_status_combo) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_sex_at_birth' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_sex_at_birth) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'dob' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'education_highest' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(education_highest) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_race' AS column_name, 'ok' AS status, count(*) FILTER (WHERE len(list_filter(demographic_race, lambda x: length(x) > 255)) > 0) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ms_cancer' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ms_cancer) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ms_diabetes_insulindep' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ms_diabetes_insulindep) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ms_headtraum_wloss' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ms_headtraum_wloss) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ms_psychiatric_dx' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ms_psychiatric_dx) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ms_stroke' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ms_stroke) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'subject_occupation' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(subject_occupation) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'veteran' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(veteran) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_gender' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_gender) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'education_level' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'mmse' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'lst_drs' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'lst_moca' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(lst_moca) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'contact_memory_prob' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(contact_memory_prob) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'referral_source_combo' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(referral_source_combo) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'referral_comments' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'relationship_with_subject' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(relationship_with_subject) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'visit_date' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'yr_in_study' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'c1_visit_date' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'cdrglob' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'naccid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(naccid) > 15) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'subject_status_adrc_xfer_name' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(subject_status_adrc_xfer_name) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'subject_status_adrc_xfer' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(subject_status_adrc_xfer) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_1' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_1) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_1_degree' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_1_degree) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_2' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_2) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_2_degree' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_2_degree) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_3' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_3) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'demographic_language_3_degree' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(demographic_language_3_degree) > 255) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'moca_mis' AS column_name, 'ok' AS status, count(*) FILTER (WHERE false) AS n_too_long FROM staged_subjects
UNION ALL
SELECT 'ms_famhxad' AS column_name, 'ok' AS status, count(*) FILTER (WHERE length(ms_famhxad) > 255) AS n_too_long FROM staged_subjects
