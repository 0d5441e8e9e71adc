-- Language slots over the language-history export, sentinels removed first.
WITH c AS (
  SELECT NULLIF(ID, -4) AS ID, NULLIF(RID, -4) AS RID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(LANGEASIEST, -4) AS LANGEASIEST, NULLIF(ENGPRS, -4) AS ENGPRS, NULLIF(SPANPRS, -4) AS SPANPRS,
    CASE WHEN OTH1LANG IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE OTH1LANG END AS OTH1LANG, NULLIF(OTH1PRS, -4) AS OTH1PRS,
    CASE WHEN LANGSPAN IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LANGSPAN END AS LANGSPAN,
    CASE WHEN LANGENG IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LANGENG END AS LANGENG
  FROM uds_lhqrev
)
SELECT ID, RID, VISCODE,
  CASE WHEN LANGEASIEST <> 3 THEN coalesce(CASE LANGEASIEST WHEN 1 THEN 'English' WHEN 2 THEN 'Spanish' WHEN 3 THEN 'Other' END, 'Unknown') ELSE OTH1LANG END AS demographic_language_1,
  CASE LANGEASIEST WHEN 1 THEN CASE ENGPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN 2 THEN CASE SPANPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN 3 THEN CASE OTH1PRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END END AS demographic_language_1_degree,
  CASE WHEN LANGEASIEST = 1 THEN LANGSPAN WHEN LANGEASIEST IN (2, 3) THEN LANGENG END AS demographic_language_2,
  CASE WHEN LANGEASIEST = 1 AND LANGSPAN IS NOT NULL THEN CASE SPANPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN LANGEASIEST IN (2, 3) THEN CASE ENGPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END END AS demographic_language_2_degree,
  CASE WHEN LANGEASIEST IN (1, 2) THEN OTH1LANG WHEN LANGEASIEST = 3 THEN LANGSPAN END AS demographic_language_3,
  CASE WHEN LANGEASIEST <> 3 THEN CASE OTH1PRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN LANGEASIEST = 3 AND LANGSPAN IS NOT NULL THEN CASE SPANPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END END AS demographic_language_3_degree
FROM c
