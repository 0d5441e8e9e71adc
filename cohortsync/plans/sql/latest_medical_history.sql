-- The medical-history row of each participant's latest visit.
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
),
ranked AS (
  SELECT *, CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) AS visit,
    row_number() OVER (PARTITION BY RID ORDER BY CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) DESC, ID DESC) AS rn
  FROM a5
)
SELECT RID, ID, visit, CANCERACTV, DIABETES, HEADINJURY, PSYCDIS, CBSTROKE FROM ranked WHERE rn = 1
