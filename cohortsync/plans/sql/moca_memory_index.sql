-- Weighted memory index; 88 voids the first and last terms only.
WITH c1 AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    NULLIF(SITEID, -4) AS SITEID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(ENTRY, -4) AS ENTRY,
    NULLIF(VERIFY, -4) AS VERIFY,
    CASE WHEN USERID IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE USERID END AS USERID,
    USERDATE,
    NULLIF(MMSELAN, -4) AS MMSELAN,
    NULLIF(MMSE, -4) AS MMSE,
    NULLIF(MOCATOTS, -4) AS MOCATOTS,
    NULLIF(XPBS01DTO, -4) AS XPBS01DTO,
    CASE WHEN VISITDATE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISITDATE END AS VISITDATE,
    NULLIF(MOCARECN, -4) AS MOCARECN,
    NULLIF(MOCARECC, -4) AS MOCARECC,
    NULLIF(MOCARECR, -4) AS MOCARECR
  FROM uds_c1npsyb
)
SELECT ID,
  CASE WHEN MOCARECN <> 88 AND MOCARECR <> 88 THEN 3 * MOCARECN + 2 * MOCARECC + MOCARECR END AS moca_mis
FROM c1
