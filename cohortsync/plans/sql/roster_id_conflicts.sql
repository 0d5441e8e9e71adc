-- Participants whose roster rows give two or more distinct registry ids.
WITH roster AS (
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
SELECT RID, list_sort(list(DISTINCT REGTRYID)) AS registry_ids
FROM roster WHERE REGTRYID IS NOT NULL
GROUP BY RID HAVING count(DISTINCT REGTRYID) > 1
