-- Demographic codes decoded to labels; unlisted codes give 'Unknown'.
WITH a1 AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    NULLIF(SITEID, -4) AS SITEID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(ENTRY, -4) AS ENTRY,
    NULLIF(VERIFY, -4) AS VERIFY,
    CASE WHEN USERID IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE USERID END AS USERID,
    USERDATE,
    CASE WHEN GENDER IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE GENDER END AS GENDER,
    NULLIF(MARISTAT, -4) AS MARISTAT,
    NULLIF(BIRTHSEX, -4) AS BIRTHSEX,
    NULLIF(BIRTHYR, -4) AS BIRTHYR,
    NULLIF(BIRTHMO, -4) AS BIRTHMO,
    NULLIF(LVLEDUC, -4) AS LVLEDUC,
    NULLIF(EDUC, -4) AS EDUC,
    NULLIF(RACE, -4) AS RACE,
    CASE WHEN PRIOCC IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE PRIOCC END AS PRIOCC,
    NULLIF(SERVED, -4) AS SERVED,
    NULLIF(MEMWORS, -4) AS MEMWORS,
    NULLIF(REFERSC, -4) AS REFERSC,
    CASE WHEN COMMENT IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COMMENT END AS COMMENT
  FROM uds_a1subdemo
)
SELECT ID,
  CASE WHEN MARISTAT IS NULL THEN NULL ELSE CASE MARISTAT WHEN 1 THEN 'Married' WHEN 2 THEN 'Widowed' WHEN 3 THEN 'Divorced' WHEN 4 THEN 'Separated' WHEN 5 THEN 'Never married' WHEN 6 THEN 'Living as married' WHEN 8 THEN 'Other' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS marital,
  CASE WHEN BIRTHSEX IS NULL THEN NULL ELSE CASE BIRTHSEX WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 8 THEN 'Prefer not to answer' WHEN 9 THEN 'Don''t know' ELSE 'Unknown' END END AS sex_at_birth,
  CASE WHEN LVLEDUC IS NULL THEN NULL ELSE CASE LVLEDUC WHEN 1 THEN 'Less than high school' WHEN 2 THEN 'High school or GED' WHEN 3 THEN 'Some college' WHEN 4 THEN 'Bachelor''s degree' WHEN 5 THEN 'Master''s degree' WHEN 6 THEN 'Doctorate' WHEN 9 THEN 'Don''t know' ELSE 'Unknown' END END AS education_highest,
  CASE WHEN SERVED IS NULL THEN NULL ELSE CASE SERVED WHEN 1 THEN 'Yes' WHEN 2 THEN 'No' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS veteran
FROM a1
