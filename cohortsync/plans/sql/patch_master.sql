-- The master patched from the staged batch: non-NULL staged values overwrite.
WITH batch AS (SELECT DISTINCT adrc_long_id, NULLIF(ad_disease_modifying, '') AS ad_disease_modifying, NULLIF(ad_symptomatic, '') AS ad_symptomatic, NULLIF(demographic_language_caregiver, '') AS demographic_language_caregiver, NULLIF(demographic_language_testing, '') AS demographic_language_testing, NULLIF(demographic_marital_status_combo, '') AS demographic_marital_status_combo, NULLIF(demographic_sex_at_birth, '') AS demographic_sex_at_birth, dob, NULLIF(education_highest, '') AS education_highest, demographic_race, NULLIF(ms_cancer, '') AS ms_cancer, NULLIF(ms_diabetes_insulindep, '') AS ms_diabetes_insulindep, NULLIF(ms_headtraum_wloss, '') AS ms_headtraum_wloss, NULLIF(ms_psychiatric_dx, '') AS ms_psychiatric_dx, NULLIF(ms_stroke, '') AS ms_stroke, NULLIF(subject_occupation, '') AS subject_occupation, NULLIF(veteran, '') AS veteran, NULLIF(demographic_gender, '') AS demographic_gender, education_level, mmse, lst_drs, NULLIF(lst_moca, '') AS lst_moca, NULLIF(contact_memory_prob, '') AS contact_memory_prob, NULLIF(referral_source_combo, '') AS referral_source_combo, NULLIF(referral_comments, '') AS referral_comments, NULLIF(relationship_with_subject, '') AS relationship_with_subject, visit_date, yr_in_study, c1_visit_date, cdrglob, NULLIF(naccid, '') AS naccid, NULLIF(subject_status_adrc_xfer_name, '') AS subject_status_adrc_xfer_name, NULLIF(subject_status_adrc_xfer, '') AS subject_status_adrc_xfer, NULLIF(demographic_language_1, '') AS demographic_language_1, NULLIF(demographic_language_1_degree, '') AS demographic_language_1_degree, NULLIF(demographic_language_2, '') AS demographic_language_2, NULLIF(demographic_language_2_degree, '') AS demographic_language_2_degree, NULLIF(demographic_language_3, '') AS demographic_language_3, NULLIF(demographic_language_3_degree, '') AS demographic_language_3_degree, moca_mis, NULLIF(ms_famhxad, '') AS ms_famhxad FROM staged_subjects)
SELECT m.id, m.adrc_long_id, coalesce(b.demographic_language_caregiver, m.demographic_language_caregiver) AS demographic_language_caregiver, coalesce(b.demographic_language_testing, m.demographic_language_testing) AS demographic_language_testing, coalesce(b.demographic_marital_status_combo, m.demographic_marital_status_combo) AS demographic_marital_status_combo, coalesce(b.demographic_sex_at_birth, m.demographic_sex_at_birth) AS demographic_sex_at_birth, coalesce(b.dob, m.dob) AS dob, coalesce(b.education_highest, m.education_highest) AS education_highest, coalesce(b.demographic_race, m.demographic_race) AS demographic_race, coalesce(b.subject_occupation, m.subject_occupation) AS subject_occupation, coalesce(b.veteran, m.veteran) AS veteran, coalesce(b.demographic_gender, m.demographic_gender) AS demographic_gender, coalesce(b.education_level, m.education_level) AS education_level, coalesce(b.mmse, m.mmse) AS mmse, coalesce(b.lst_moca, m.lst_moca) AS lst_moca, coalesce(b.lst_drs, m.lst_drs) AS lst_drs, coalesce(b.naccid, m.naccid) AS naccid, coalesce(b.subject_status_adrc_xfer_name, m.subject_status_adrc_xfer_name) AS subject_status_adrc_xfer_name, coalesce(b.subject_status_adrc_xfer, m.subject_status_adrc_xfer) AS subject_status_adrc_xfer, coalesce(b.cdrglob, m.cdrglob) AS cdrglob, coalesce(b.demographic_language_1, m.demographic_language_1) AS demographic_language_1, coalesce(b.demographic_language_1_degree, m.demographic_language_1_degree) AS demographic_language_1_degree, coalesce(b.demographic_language_2, m.demographic_language_2) AS demographic_language_2, coalesce(b.demographic_language_2_degree, m.demographic_language_2_degree) AS demographic_language_2_degree, coalesce(b.demographic_language_3, m.demographic_language_3) AS demographic_language_3, coalesce(b.demographic_language_3_degree, m.demographic_language_3_degree) AS demographic_language_3_degree
FROM tbl_subject m LEFT JOIN batch b ON m.adrc_long_id = b.adrc_long_id
