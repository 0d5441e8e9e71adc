-- Before-images of the staged subjects, archived at 2020-01-01 00:00:00: every staged master
-- row once, times its screening rows, recruitment rows, newest informant and the visit
-- rows of its highest study year (a missing child gives NULLs).
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY id DESC) AS rn
    FROM tbl_subject_contacts WHERE contact_type = 'Informant' AND subject_id IS NOT NULL
  ) WHERE rn = 1
),
latest AS (
  SELECT t.* FROM tbl_visits t
  JOIN (SELECT subject_id, max(yr_in_study) AS y FROM tbl_visits WHERE subject_id IS NOT NULL GROUP BY subject_id) x
    ON t.subject_id = x.subject_id AND t.yr_in_study = x.y
)
SELECT (SELECT CAST(coalesce(max(migration_id), 0) + 1 AS INTEGER) FROM version_control) AS migration_id,
  TIMESTAMP '2020-01-01 00:00:00' AS archived_at,
  CAST(m.id AS BIGINT) AS subject_id,
  CAST(m.adrc_long_id AS BIGINT) AS adrc_long_id,
  CAST(v.yr_in_study AS INTEGER) AS yr_in_study,
  CAST(s.ad_disease_modifying AS VARCHAR) AS ad_disease_modifying,
  CAST(s.ad_symptomatic AS VARCHAR) AS ad_symptomatic,
  CAST(s.ms_cancer AS VARCHAR) AS ms_cancer,
  CAST(s.ms_diabetes_insulindep AS VARCHAR) AS ms_diabetes_insulindep,
  CAST(s.ms_headtraum_wloss AS VARCHAR) AS ms_headtraum_wloss,
  CAST(s.ms_psychiatric_dx AS VARCHAR) AS ms_psychiatric_dx,
  CAST(s.ms_stroke AS VARCHAR) AS ms_stroke,
  CAST(m.demographic_language_caregiver AS VARCHAR) AS demographic_language_caregiver,
  CAST(m.demographic_language_testing AS VARCHAR) AS demographic_language_testing,
  CAST(m.demographic_marital_status_combo AS VARCHAR) AS demographic_marital_status_combo,
  CAST(m.demographic_sex_at_birth AS VARCHAR) AS demographic_sex_at_birth,
  CAST(m.dob AS DATE) AS dob,
  CAST(m.education_highest AS VARCHAR) AS education_highest,
  CAST(m.demographic_race AS VARCHAR[]) AS demographic_race,
  CAST(m.subject_occupation AS VARCHAR) AS subject_occupation,
  CAST(m.veteran AS VARCHAR) AS veteran,
  CAST(m.demographic_gender AS VARCHAR) AS demographic_gender,
  CAST(m.education_level AS INTEGER) AS education_level,
  CAST(m.mmse AS INTEGER) AS mmse,
  CAST(m.lst_moca AS VARCHAR) AS lst_moca,
  CAST(m.lst_drs AS INTEGER) AS lst_drs,
  CAST(m.naccid AS VARCHAR) AS naccid,
  CAST(m.subject_status_adrc_xfer_name AS VARCHAR) AS subject_status_adrc_xfer_name,
  CAST(m.subject_status_adrc_xfer AS VARCHAR) AS subject_status_adrc_xfer,
  CAST(m.cdrglob AS DOUBLE) AS cdrglob,
  CAST(s.contact_memory_prob AS VARCHAR) AS screen_contact_memory_prob,
  CAST(s.ms_famhxad AS VARCHAR) AS ms_famhxad,
  CAST(v.contact_memory_prob AS VARCHAR) AS contact_memory_prob,
  CAST(r.referral_source_combo AS VARCHAR) AS referral_source_combo,
  CAST(r.referral_comments AS VARCHAR) AS referral_comments,
  CAST(c.relationship_with_subject AS VARCHAR) AS relationship_with_subject,
  CAST(v.contact_memory_prob_onset_yr AS DATE) AS contact_memory_prob_onset_yr,
  CAST(v.mmse AS INTEGER) AS visits_mmse,
  CAST(v.mmse_date AS DATE) AS visits_mmse_date,
  CAST(v.moca AS INTEGER) AS visits_moca,
  CAST(v.moca_date AS DATE) AS visits_moca_date,
  CAST(v.drs AS INTEGER) AS visits_drs,
  CAST(v.drs_date AS DATE) AS visits_drs_date,
  CAST(m.demographic_language_1 AS VARCHAR) AS demographic_language_1,
  CAST(m.demographic_language_1_degree AS VARCHAR) AS demographic_language_1_degree,
  CAST(m.demographic_language_2 AS VARCHAR) AS demographic_language_2,
  CAST(m.demographic_language_2_degree AS VARCHAR) AS demographic_language_2_degree,
  CAST(m.demographic_language_3 AS VARCHAR) AS demographic_language_3,
  CAST(m.demographic_language_3_degree AS VARCHAR) AS demographic_language_3_degree,
  CAST(v.moca_mis AS INTEGER) AS moca_mis
FROM tbl_subject m
LEFT JOIN tbl_subject_screen s ON m.id = s.subject_id
LEFT JOIN tbl_recruitment r ON m.id = r.subject_id
LEFT JOIN newest c ON m.id = c.subject_id
LEFT JOIN latest v ON m.id = v.subject_id
WHERE m.adrc_long_id IN (SELECT adrc_long_id FROM staged_subjects)
