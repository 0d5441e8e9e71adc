-- Consolidation written as the literal chain of full outer joins, then the latest visit.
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
a5 AS (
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
a3 AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    NULLIF(SITEID, -4) AS SITEID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(ENTRY, -4) AS ENTRY,
    NULLIF(VERIFY, -4) AS VERIFY,
    CASE WHEN USERID IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE USERID END AS USERID,
    USERDATE,
    NULLIF(FHSREL, -4) AS FHSREL,
    NULLIF(FHS01ETPR, -4) AS FHS01ETPR,
    NULLIF(FHS01ETSEC, -4) AS FHS01ETSEC
  FROM uds_a3xfhs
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
flags AS (
  SELECT
    RID,
    CASE WHEN bool_or(coalesce(FHS01ETPR IN (1, 2, 3, 5, 6, 11), false)) THEN 1 WHEN count(FHS01ETPR) > 0 THEN 0 ELSE 9 END AS FHS01ETPR,
    CASE WHEN bool_or(coalesce(FHS01ETSEC IN (1, 2, 3, 5, 6, 11), false)) THEN 1 WHEN count(FHS01ETSEC) > 0 THEN 0 ELSE 9 END AS FHS01ETSEC
  FROM a3
  WHERE RID IS NOT NULL
  GROUP BY RID
),
a5_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY RID ORDER BY CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) DESC, ID DESC) AS rn FROM a5
  ) WHERE rn = 1
),
j1 AS (
  SELECT coalesce(a1.RID, c1.RID) AS RID, coalesce(a1.VISCODE, c1.VISCODE) AS VISCODE,
    a1.ID AS a1_id, c1.ID AS c1_id,
    a1.GENDER, a1.MARISTAT, a1.BIRTHSEX, a1.BIRTHYR, a1.BIRTHMO, a1.LVLEDUC, a1.EDUC, a1.RACE, a1.PRIOCC, a1.SERVED, a1.MEMWORS, a1.REFERSC, a1.COMMENT,
    c1.MMSELAN, c1.MMSE, c1.MOCATOTS, c1.XPBS01DTO, c1.VISITDATE, c1.MOCARECN, c1.MOCARECC, c1.MOCARECR
  FROM a1 FULL OUTER JOIN c1 ON a1.RID = c1.RID AND a1.VISCODE = c1.VISCODE
),
j2 AS (
  SELECT coalesce(j1.RID, m.RID) AS RID, j1.* EXCLUDE (RID), m.CANCERACTV, m.DIABETES, m.HEADINJURY, m.PSYCDIS, m.CBSTROKE
  FROM j1 FULL OUTER JOIN a5_latest m ON j1.RID = m.RID
),
j3 AS (
  SELECT coalesce(j2.RID, f.RID) AS RID, j2.* EXCLUDE (RID), f.FHS01ETPR, f.FHS01ETSEC
  FROM j2 FULL OUTER JOIN flags f ON j2.RID = f.RID
),
j4 AS (
  SELECT coalesce(j3.RID, r.RID) AS RID, j3.* EXCLUDE (RID), r.ID AS roster_id, r.REGTRYID, r.NACCID
  FROM j3 FULL OUTER JOIN roster r ON j3.RID = r.RID
),
ranked AS (
  SELECT *, CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) AS visit,
    row_number() OVER (PARTITION BY RID ORDER BY CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) DESC, a1_id DESC NULLS LAST, c1_id DESC NULLS LAST, roster_id DESC NULLS LAST) AS rn
  FROM j4
  WHERE VISCODE IS NOT NULL
)
SELECT RID, VISCODE, visit, REGTRYID, NACCID,
  GENDER, MARISTAT, BIRTHSEX, BIRTHYR, BIRTHMO, LVLEDUC, EDUC, RACE, PRIOCC, SERVED, MEMWORS, REFERSC, COMMENT,
  MMSELAN, MMSE, MOCATOTS, XPBS01DTO, VISITDATE, MOCARECN, MOCARECC, MOCARECR,
  CANCERACTV, DIABETES, HEADINJURY, PSYCDIS, CBSTROKE,
  FHS01ETPR, FHS01ETSEC
FROM ranked
WHERE rn = 1 AND REGTRYID IS NOT NULL
