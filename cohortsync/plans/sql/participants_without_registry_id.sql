-- Visit-form participants without any roster row that gives a registry id.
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
),
c1 AS (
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
),
roster AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    NULLIF(SITEID, -4) AS SITEID,
    NULLIF(ENTRY, -4) AS ENTRY,
    NULLIF(VERIFY, -4) AS VERIFY,
    CASE WHEN USERID IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE USERID END AS USERID,
    USERDATE,
    NULLIF(REGTRYID, -4) AS REGTRYID,
    CASE WHEN NACCID IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NACCID END AS NACCID
  FROM uds_roster
),
visiting AS (
  SELECT DISTINCT RID FROM (
    SELECT RID FROM a1 WHERE VISCODE IS NOT NULL UNION ALL SELECT RID FROM c1 WHERE VISCODE IS NOT NULL
  )
),
rost AS (SELECT RID, bool_or(REGTRYID IS NOT NULL) AS has_id FROM roster GROUP BY RID)
SELECT v.RID, CASE WHEN r.RID IS NULL THEN 'no roster row' ELSE 'no registry id' END AS reason
FROM visiting v LEFT JOIN rost r ON v.RID = r.RID
WHERE r.RID IS NULL OR NOT r.has_id
