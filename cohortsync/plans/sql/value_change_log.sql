-- Changes between each archived state of a subject and its next one, one master column at a time.
WITH states AS (
  SELECT subject_id, migration_id, demographic_language_caregiver, demographic_language_testing, demographic_marital_status_combo, demographic_sex_at_birth, dob, education_highest, demographic_race, subject_occupation, veteran, demographic_gender, education_level, mmse, lst_moca, lst_drs, naccid, subject_status_adrc_xfer_name, subject_status_adrc_xfer, cdrglob, demographic_language_1, demographic_language_1_degree, demographic_language_2, demographic_language_2_degree, demographic_language_3, demographic_language_3_degree FROM version_control
  UNION ALL BY NAME
  SELECT id AS subject_id, 1000000000 AS migration_id, demographic_language_caregiver, demographic_language_testing, demographic_marital_status_combo, demographic_sex_at_birth, dob, education_highest, demographic_race, subject_occupation, veteran, demographic_gender, education_level, mmse, lst_moca, lst_drs, naccid, subject_status_adrc_xfer_name, subject_status_adrc_xfer, cdrglob, demographic_language_1, demographic_language_1_degree, demographic_language_2, demographic_language_2_degree, demographic_language_3, demographic_language_3_degree FROM tbl_subject
),
texts AS (
  SELECT subject_id, migration_id,
    demographic_language_caregiver::VARCHAR AS demographic_language_caregiver,
    demographic_language_testing::VARCHAR AS demographic_language_testing,
    demographic_marital_status_combo::VARCHAR AS demographic_marital_status_combo,
    demographic_sex_at_birth::VARCHAR AS demographic_sex_at_birth,
    dob::VARCHAR AS dob,
    education_highest::VARCHAR AS education_highest,
    '{' || array_to_string(demographic_race, ',') || '}' AS demographic_race,
    subject_occupation::VARCHAR AS subject_occupation,
    veteran::VARCHAR AS veteran,
    demographic_gender::VARCHAR AS demographic_gender,
    education_level::VARCHAR AS education_level,
    mmse::VARCHAR AS mmse,
    lst_moca::VARCHAR AS lst_moca,
    lst_drs::VARCHAR AS lst_drs,
    naccid::VARCHAR AS naccid,
    subject_status_adrc_xfer_name::VARCHAR AS subject_status_adrc_xfer_name,
    subject_status_adrc_xfer::VARCHAR AS subject_status_adrc_xfer,
    cdrglob::VARCHAR AS cdrglob,
    demographic_language_1::VARCHAR AS demographic_language_1,
    demographic_language_1_degree::VARCHAR AS demographic_language_1_degree,
    demographic_language_2::VARCHAR AS demographic_language_2,
    demographic_language_2_degree::VARCHAR AS demographic_language_2_degree,
    demographic_language_3::VARCHAR AS demographic_language_3,
    demographic_language_3_degree::VARCHAR AS demographic_language_3_degree
  FROM states
),
cells AS (
  SELECT * FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (demographic_language_caregiver, demographic_language_testing, demographic_marital_status_combo, demographic_sex_at_birth, dob, education_highest, demographic_race, subject_occupation, veteran, demographic_gender, education_level, mmse, lst_moca, lst_drs, naccid, subject_status_adrc_xfer_name, subject_status_adrc_xfer, cdrglob, demographic_language_1, demographic_language_1_degree, demographic_language_2, demographic_language_2_degree, demographic_language_3, demographic_language_3_degree))
),
per_run AS (SELECT subject_id, migration_id, column_name, max(v) AS old_value FROM cells GROUP BY ALL),
paired AS (
  SELECT *, lead(old_value) OVER w AS new_value, lead(migration_id) OVER w AS next_run FROM per_run
  WINDOW w AS (PARTITION BY subject_id, column_name ORDER BY migration_id)
)
SELECT subject_id, migration_id, column_name, old_value, new_value FROM paired
WHERE next_run IS NOT NULL AND old_value IS DISTINCT FROM new_value
