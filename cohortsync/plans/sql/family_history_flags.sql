-- Per participant, two three-state family-history flags over all rows.
WITH a3 AS (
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
)
SELECT
    RID,
    CASE WHEN bool_or(coalesce(FHS01ETPR IN (1, 2, 3, 5, 6, 11), false)) THEN 1 WHEN count(FHS01ETPR) > 0 THEN 0 ELSE 9 END AS FHS01ETPR,
    CASE WHEN bool_or(coalesce(FHS01ETSEC IN (1, 2, 3, 5, 6, 11), false)) THEN 1 WHEN count(FHS01ETSEC) > 0 THEN 0 ELSE 9 END AS FHS01ETSEC
  FROM a3
  WHERE RID IS NOT NULL
  GROUP BY RID
