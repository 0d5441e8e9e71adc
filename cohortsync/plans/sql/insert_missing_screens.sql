-- New screening rows for staged subjects without one.
WITH batch AS (SELECT DISTINCT adrc_long_id, NULLIF(ad_disease_modifying, '') AS ad_disease_modifying, NULLIF(ad_symptomatic, '') AS ad_symptomatic, NULLIF(demographic_language_caregiver, '') AS demographic_language_caregiver, NULLIF(demographic_language_testing, '') AS demographic_language_testing, NULLIF(demographic_marital_status_combo, '') AS demographic_marital_status_combo, NULLIF(demographic_sex_at_birth, '') AS demographic_sex_at_birth, dob, NULLIF(education_highest, '') AS education_highest, demographic_race, NULLIF(ms_cancer, '') AS ms_cancer, NULLIF(ms_diabetes_insulindep, '') AS ms_diabetes_insulindep, NULLIF(ms_headtraum_wloss, '') AS ms_headtraum_wloss, NULLIF(ms_psychiatric_dx, '') AS ms_psychiatric_dx, NULLIF(ms_stroke, '') AS ms_stroke, NULLIF(subject_occupation, '') AS subject_occupation, NULLIF(veteran, '') AS veteran, NULLIF(demographic_gender, '') AS demographic_gender, education_level, mmse, lst_drs, NULLIF(lst_moca, '') AS lst_moca, NULLIF(contact_memory_prob, '') AS contact_memory_prob, NULLIF(referral_source_combo, '') AS referral_source_combo, NULLIF(referral_comments, '') AS referral_comments, NULLIF(relationship_with_subject, '') AS relationship_with_subject, visit_date, yr_in_study, c1_visit_date, cdrglob, NULLIF(naccid, '') AS naccid, NULLIF(subject_status_adrc_xfer_name, '') AS subject_status_adrc_xfer_name, NULLIF(subject_status_adrc_xfer, '') AS subject_status_adrc_xfer, NULLIF(demographic_language_1, '') AS demographic_language_1, NULLIF(demographic_language_1_degree, '') AS demographic_language_1_degree, NULLIF(demographic_language_2, '') AS demographic_language_2, NULLIF(demographic_language_2_degree, '') AS demographic_language_2_degree, NULLIF(demographic_language_3, '') AS demographic_language_3, NULLIF(demographic_language_3_degree, '') AS demographic_language_3_degree, moca_mis, NULLIF(ms_famhxad, '') AS ms_famhxad FROM staged_subjects),
res AS (SELECT m.id AS sid, b.* FROM batch b JOIN tbl_subject m ON b.adrc_long_id = m.adrc_long_id)
SELECT sid AS subject_id, ad_disease_modifying, ad_symptomatic, ms_cancer, ms_diabetes_insulindep, ms_headtraum_wloss, ms_psychiatric_dx, ms_stroke, contact_memory_prob, ms_famhxad FROM res
WHERE sid NOT IN (SELECT subject_id FROM tbl_subject_screen WHERE subject_id IS NOT NULL)
