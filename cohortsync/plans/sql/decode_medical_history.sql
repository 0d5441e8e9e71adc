-- The five medical-history codes decoded with the yes/no map.
WITH a5 AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    NULLIF(SITEID, -4) AS SITEID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(ENTRY, -4) AS ENTRY,
    NULLIF(VERIFY, -4) AS VERIFY,
    CASE WHEN USERID IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE USERID END AS USERID,
    USERDATE,
    NULLIF(CANCERACTV, -4) AS CANCERACTV,
    NULLIF(DIABETES, -4) AS DIABETES,
    NULLIF(HEADINJURY, -4) AS HEADINJURY,
    NULLIF(PSYCDIS, -4) AS PSYCDIS,
    NULLIF(CBSTROKE, -4) AS CBSTROKE
  FROM uds_a5subhst
)
SELECT ID,
  CASE WHEN CANCERACTV IS NULL THEN NULL ELSE CASE CANCERACTV WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_cancer,
  CASE WHEN DIABETES IS NULL THEN NULL ELSE CASE DIABETES WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_diabetes_insulindep,
  CASE WHEN HEADINJURY IS NULL THEN NULL ELSE CASE HEADINJURY WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_headtraum_wloss,
  CASE WHEN PSYCDIS IS NULL THEN NULL ELSE CASE PSYCDIS WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_psychiatric_dx,
  CASE WHEN CBSTROKE IS NULL THEN NULL ELSE CASE CBSTROKE WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_stroke
FROM a5
