-- All five tables against version 1: every informant and every visit row of the subject's
-- current latest year, one row per combination that differs anywhere (NULL equals NULL).
WITH v AS (SELECT * FROM version_control WHERE migration_id = 1),
lv AS (
  SELECT t.* FROM tbl_visits t
  JOIN (SELECT subject_id, max(yr_in_study) AS y FROM tbl_visits WHERE subject_id IS NOT NULL GROUP BY subject_id) x
    ON t.subject_id = x.subject_id AND t.yr_in_study = x.y
)
SELECT m.id, m.adrc_long_id,
  m.demographic_language_caregiver AS current_demographic_language_caregiver, v.demographic_language_caregiver AS archived_demographic_language_caregiver,
  m.demographic_language_testing AS current_demographic_language_testing, v.demographic_language_testing AS archived_demographic_language_testing,
  m.demographic_marital_status_combo AS current_demographic_marital_status_combo, v.demographic_marital_status_combo AS archived_demographic_marital_status_combo,
  m.demographic_sex_at_birth AS current_demographic_sex_at_birth, v.demographic_sex_at_birth AS archived_demographic_sex_at_birth,
  m.dob AS current_dob, v.dob AS archived_dob,
  m.education_highest AS current_education_highest, v.education_highest AS archived_education_highest,
  m.demographic_race AS current_demographic_race, v.demographic_race AS archived_demographic_race,
  m.subject_occupation AS current_subject_occupation, v.subject_occupation AS archived_subject_occupation,
  m.veteran AS current_veteran, v.veteran AS archived_veteran,
  m.demographic_gender AS current_demographic_gender, v.demographic_gender AS archived_demographic_gender,
  m.education_level AS current_education_level, v.education_level AS archived_education_level,
  m.mmse AS current_mmse, v.mmse AS archived_mmse,
  m.lst_moca AS current_lst_moca, v.lst_moca AS archived_lst_moca,
  m.lst_drs AS current_lst_drs, v.lst_drs AS archived_lst_drs,
  m.naccid AS current_naccid, v.naccid AS archived_naccid,
  m.subject_status_adrc_xfer_name AS current_subject_status_adrc_xfer_name, v.subject_status_adrc_xfer_name AS archived_subject_status_adrc_xfer_name,
  m.subject_status_adrc_xfer AS current_subject_status_adrc_xfer, v.subject_status_adrc_xfer AS archived_subject_status_adrc_xfer,
  m.cdrglob AS current_cdrglob, v.cdrglob AS archived_cdrglob,
  s.ad_disease_modifying AS current_screen_ad_disease_modifying, v.ad_disease_modifying AS archived_screen_ad_disease_modifying,
  s.ad_symptomatic AS current_screen_ad_symptomatic, v.ad_symptomatic AS archived_screen_ad_symptomatic,
  s.ms_cancer AS current_screen_ms_cancer, v.ms_cancer AS archived_screen_ms_cancer,
  s.ms_diabetes_insulindep AS current_screen_ms_diabetes_insulindep, v.ms_diabetes_insulindep AS archived_screen_ms_diabetes_insulindep,
  s.ms_headtraum_wloss AS current_screen_ms_headtraum_wloss, v.ms_headtraum_wloss AS archived_screen_ms_headtraum_wloss,
  s.ms_psychiatric_dx AS current_screen_ms_psychiatric_dx, v.ms_psychiatric_dx AS archived_screen_ms_psychiatric_dx,
  s.ms_stroke AS current_screen_ms_stroke, v.ms_stroke AS archived_screen_ms_stroke,
  s.contact_memory_prob AS current_screen_contact_memory_prob, v.screen_contact_memory_prob AS archived_screen_contact_memory_prob,
  r.referral_source_combo AS current_referral_source_combo, v.referral_source_combo AS archived_referral_source_combo,
  r.referral_comments AS current_referral_comments, v.referral_comments AS archived_referral_comments,
  c.relationship_with_subject AS current_relationship_with_subject, v.relationship_with_subject AS archived_relationship,
  lv.contact_memory_prob AS current_visit_contact_memory_prob, v.contact_memory_prob AS archived_visit_contact_memory_prob,
  lv.contact_memory_prob_onset_yr AS current_visit_contact_memory_prob_onset_yr, v.contact_memory_prob_onset_yr AS archived_visit_contact_memory_prob_onset_yr,
  lv.mmse AS current_visit_mmse, v.visits_mmse AS archived_visit_mmse,
  lv.mmse_date AS current_visit_mmse_date, v.visits_mmse_date AS archived_visit_mmse_date,
  lv.moca AS current_visit_moca, v.visits_moca AS archived_visit_moca,
  lv.moca_date AS current_visit_moca_date, v.visits_moca_date AS archived_visit_moca_date,
  lv.drs AS current_visit_drs, v.visits_drs AS archived_visit_drs,
  lv.drs_date AS current_visit_drs_date, v.visits_drs_date AS archived_visit_drs_date
FROM tbl_subject m
JOIN v ON m.adrc_long_id = v.adrc_long_id
LEFT JOIN tbl_subject_screen s ON m.id = s.subject_id
LEFT JOIN tbl_recruitment r ON m.id = r.subject_id
LEFT JOIN tbl_subject_contacts c ON m.id = c.subject_id AND c.contact_type = 'Informant'
LEFT JOIN lv ON m.id = lv.subject_id
WHERE m.demographic_language_caregiver IS DISTINCT FROM v.demographic_language_caregiver
  OR m.demographic_language_testing IS DISTINCT FROM v.demographic_language_testing
  OR m.demographic_marital_status_combo IS DISTINCT FROM v.demographic_marital_status_combo
  OR m.demographic_sex_at_birth IS DISTINCT FROM v.demographic_sex_at_birth
  OR m.dob IS DISTINCT FROM v.dob
  OR m.education_highest IS DISTINCT FROM v.education_highest
  OR m.demographic_race IS DISTINCT FROM v.demographic_race
  OR m.subject_occupation IS DISTINCT FROM v.subject_occupation
  OR m.veteran IS DISTINCT FROM v.veteran
  OR m.demographic_gender IS DISTINCT FROM v.demographic_gender
  OR m.education_level IS DISTINCT FROM v.education_level
  OR m.mmse IS DISTINCT FROM v.mmse
  OR m.lst_moca IS DISTINCT FROM v.lst_moca
  OR m.lst_drs IS DISTINCT FROM v.lst_drs
  OR m.naccid IS DISTINCT FROM v.naccid
  OR m.subject_status_adrc_xfer_name IS DISTINCT FROM v.subject_status_adrc_xfer_name
  OR m.subject_status_adrc_xfer IS DISTINCT FROM v.subject_status_adrc_xfer
  OR m.cdrglob IS DISTINCT FROM v.cdrglob
  OR s.ad_disease_modifying IS DISTINCT FROM v.ad_disease_modifying
  OR s.ad_symptomatic IS DISTINCT FROM v.ad_symptomatic
  OR s.ms_cancer IS DISTINCT FROM v.ms_cancer
  OR s.ms_diabetes_insulindep IS DISTINCT FROM v.ms_diabetes_insulindep
  OR s.ms_headtraum_wloss IS DISTINCT FROM v.ms_headtraum_wloss
  OR s.ms_psychiatric_dx IS DISTINCT FROM v.ms_psychiatric_dx
  OR s.ms_stroke IS DISTINCT FROM v.ms_stroke
  OR s.contact_memory_prob IS DISTINCT FROM v.screen_contact_memory_prob
  OR r.referral_source_combo IS DISTINCT FROM v.referral_source_combo
  OR r.referral_comments IS DISTINCT FROM v.referral_comments
  OR c.relationship_with_subject IS DISTINCT FROM v.relationship_with_subject
  OR lv.contact_memory_prob IS DISTINCT FROM v.contact_memory_prob
  OR lv.contact_memory_prob_onset_yr IS DISTINCT FROM v.contact_memory_prob_onset_yr
  OR lv.mmse IS DISTINCT FROM v.visits_mmse
  OR lv.mmse_date IS DISTINCT FROM v.visits_mmse_date
  OR lv.moca IS DISTINCT FROM v.visits_moca
  OR lv.moca_date IS DISTINCT FROM v.visits_moca_date
  OR lv.drs IS DISTINCT FROM v.visits_drs
  OR lv.drs_date IS DISTINCT FROM v.visits_drs_date
