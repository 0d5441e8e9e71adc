-- Per column of the demographics export: sentinel values and values already NULL.
SELECT 'ID' AS column_name, count(*) FILTER (WHERE ID = -4) AS n_sentinel, count(*) FILTER (WHERE ID IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'RID' AS column_name, count(*) FILTER (WHERE RID = -4) AS n_sentinel, count(*) FILTER (WHERE RID IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'SITEID' AS column_name, count(*) FILTER (WHERE SITEID = -4) AS n_sentinel, count(*) FILTER (WHERE SITEID IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'VISCODE' AS column_name, count(*) FILTER (WHERE VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS n_sentinel, count(*) FILTER (WHERE VISCODE IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'ENTRY' AS column_name, count(*) FILTER (WHERE ENTRY = -4) AS n_sentinel, count(*) FILTER (WHERE ENTRY IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'VERIFY' AS column_name, count(*) FILTER (WHERE VERIFY = -4) AS n_sentinel, count(*) FILTER (WHERE VERIFY IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'USERID' AS column_name, count(*) FILTER (WHERE USERID IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS n_sentinel, count(*) FILTER (WHERE USERID IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'USERDATE' AS column_name, 0 AS n_sentinel, count(*) FILTER (WHERE USERDATE IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'GENDER' AS column_name, count(*) FILTER (WHERE GENDER IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS n_sentinel, count(*) FILTER (WHERE GENDER IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'MARISTAT' AS column_name, count(*) FILTER (WHERE MARISTAT = -4) AS n_sentinel, count(*) FILTER (WHERE MARISTAT IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'BIRTHSEX' AS column_name, count(*) FILTER (WHERE BIRTHSEX = -4) AS n_sentinel, count(*) FILTER (WHERE BIRTHSEX IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'BIRTHYR' AS column_name, count(*) FILTER (WHERE BIRTHYR = -4) AS n_sentinel, count(*) FILTER (WHERE BIRTHYR IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'BIRTHMO' AS column_name, count(*) FILTER (WHERE BIRTHMO = -4) AS n_sentinel, count(*) FILTER (WHERE BIRTHMO IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'LVLEDUC' AS column_name, count(*) FILTER (WHERE LVLEDUC = -4) AS n_sentinel, count(*) FILTER (WHERE LVLEDUC IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'EDUC' AS column_name, count(*) FILTER (WHERE EDUC = -4) AS n_sentinel, count(*) FILTER (WHERE EDUC IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'RACE' AS column_name, count(*) FILTER (WHERE RACE = -4) AS n_sentinel, count(*) FILTER (WHERE RACE IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'PRIOCC' AS column_name, count(*) FILTER (WHERE PRIOCC IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS n_sentinel, count(*) FILTER (WHERE PRIOCC IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'SERVED' AS column_name, count(*) FILTER (WHERE SERVED = -4) AS n_sentinel, count(*) FILTER (WHERE SERVED IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'MEMWORS' AS column_name, count(*) FILTER (WHERE MEMWORS = -4) AS n_sentinel, count(*) FILTER (WHERE MEMWORS IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'REFERSC' AS column_name, count(*) FILTER (WHERE REFERSC = -4) AS n_sentinel, count(*) FILTER (WHERE REFERSC IS NULL) AS n_null FROM uds_a1subdemo
UNION ALL
SELECT 'COMMENT' AS column_name, count(*) FILTER (WHERE COMMENT IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS n_sentinel, count(*) FILTER (WHERE COMMENT IS NULL) AS n_null FROM uds_a1subdemo
