-- Full outer join of demographics rows with the roster on the participant.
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
)
SELECT coalesce(a1.RID, roster.RID) AS RID, a1.ID AS a1_id, roster.ID AS roster_id, a1.VISCODE, roster.REGTRYID
FROM a1 FULL OUTER JOIN roster ON a1.RID = roster.RID
