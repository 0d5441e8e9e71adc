-- The demographics export with the columns the mapping table lists, renamed to their targets.
SELECT
  NULLIF(ID, -4) AS ID,
  NULLIF(RID, -4) AS RID,
  CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
  CASE WHEN GENDER IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE GENDER END AS demographic_gender,
  NULLIF(MARISTAT, -4) AS demographic_marital_status_combo,
  NULLIF(BIRTHSEX, -4) AS demographic_sex_at_birth,
  NULLIF(BIRTHYR, -4) AS BIRTHYR,
  NULLIF(BIRTHMO, -4) AS BIRTHMO,
  NULLIF(LVLEDUC, -4) AS education_highest,
  NULLIF(EDUC, -4) AS education_level,
  NULLIF(RACE, -4) AS demographic_race,
  CASE WHEN PRIOCC IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE PRIOCC END AS subject_occupation,
  NULLIF(SERVED, -4) AS veteran,
  NULLIF(MEMWORS, -4) AS contact_memory_prob,
  NULLIF(REFERSC, -4) AS referral_source_combo,
  CASE WHEN COMMENT IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COMMENT END AS referral_comments
FROM uds_a1subdemo
