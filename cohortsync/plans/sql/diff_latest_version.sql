-- Master rows that differ from the latest version on 14 columns.
SELECT m.adrc_long_id, m.demographic_language_caregiver AS subject_language_caregiver, v.demographic_language_caregiver AS version_language_caregiver, m.demographic_language_testing AS subject_language_testing, v.demographic_language_testing AS version_language_testing, m.demographic_marital_status_combo AS subject_marital_status, v.demographic_marital_status_combo AS version_marital_status, m.demographic_sex_at_birth AS subject_sex_at_birth, v.demographic_sex_at_birth AS version_sex_at_birth, m.dob AS subject_dob, v.dob AS version_dob, m.education_highest AS subject_education_highest, v.education_highest AS version_education_highest, m.demographic_race AS subject_race, v.demographic_race AS version_race, m.subject_occupation AS subject_occupation, v.subject_occupation AS version_occupation, m.veteran AS subject_veteran, v.veteran AS version_veteran, m.demographic_gender AS subject_gender, v.demographic_gender AS version_gender, m.education_level AS subject_education_level, v.education_level AS version_education_level, m.mmse AS subject_mmse, v.mmse AS version_mmse, m.lst_moca AS subject_lst_moca, v.lst_moca AS version_lst_moca, m.lst_drs AS subject_lst_drs, v.lst_drs AS version_lst_drs
FROM tbl_subject m JOIN version_control v ON m.adrc_long_id = v.adrc_long_id
WHERE v.migration_id = (SELECT max(migration_id) FROM version_control) AND (m.demographic_language_caregiver IS DISTINCT FROM v.demographic_language_caregiver OR m.demographic_language_testing IS DISTINCT FROM v.demographic_language_testing OR m.demographic_marital_status_combo IS DISTINCT FROM v.demographic_marital_status_combo OR m.demographic_sex_at_birth IS DISTINCT FROM v.demographic_sex_at_birth OR m.dob IS DISTINCT FROM v.dob OR m.education_highest IS DISTINCT FROM v.education_highest OR m.demographic_race IS DISTINCT FROM v.demographic_race OR m.subject_occupation IS DISTINCT FROM v.subject_occupation OR m.veteran IS DISTINCT FROM v.veteran OR m.demographic_gender IS DISTINCT FROM v.demographic_gender OR m.education_level IS DISTINCT FROM v.education_level OR m.mmse IS DISTINCT FROM v.mmse OR m.lst_moca IS DISTINCT FROM v.lst_moca OR m.lst_drs IS DISTINCT FROM v.lst_drs)
