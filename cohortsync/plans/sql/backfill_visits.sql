-- Every visit of the exports patches its subject's rows of that study year; NULL keeps the old value.
WITH registry AS (
  SELECT * FROM (
    SELECT NULLIF(ID, -4) AS ID, NULLIF(RID, -4) AS RID, CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
      NULLIF(ADRCVIS, -4) AS ADRCVIS, CASE WHEN VISITDATE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISITDATE END AS VISITDATE
    FROM uds_forms WHERE FORM = 'registry'
  ) QUALIFY row_number() OVER (PARTITION BY RID, VISCODE ORDER BY ID DESC) = 1
),
c1 AS (
  SELECT * FROM (
    SELECT NULLIF(ID, -4) AS ID, NULLIF(RID, -4) AS RID, CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
      NULLIF(MMSE, -4) AS MMSE, NULLIF(MOCATOTS, -4) AS MOCATOTS, NULLIF(XPBS01DTO, -4) AS XPBS01DTO,
      NULLIF(MOCARECN, -4) AS MOCARECN, NULLIF(MOCARECC, -4) AS MOCARECC, NULLIF(MOCARECR, -4) AS MOCARECR,
      CASE WHEN VISITDATE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISITDATE END AS VISITDATE
    FROM uds_c1npsyb
  ) QUALIFY row_number() OVER (PARTITION BY RID, VISCODE ORDER BY ID DESC) = 1
),
a1 AS (
  SELECT * FROM (
    SELECT NULLIF(ID, -4) AS ID, NULLIF(RID, -4) AS RID, CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE, NULLIF(MEMWORS, -4) AS MEMWORS
    FROM uds_a1subdemo
  ) QUALIFY row_number() OVER (PARTITION BY RID, VISCODE ORDER BY ID DESC) = 1
),
roster AS (
  SELECT * FROM (SELECT NULLIF(ID, -4) AS ID, NULLIF(RID, -4) AS RID, NULLIF(REGTRYID, -4) AS REGTRYID FROM uds_roster)
  QUALIFY row_number() OVER (PARTITION BY RID ORDER BY ID DESC) = 1
),
visits AS (
  SELECT roster.REGTRYID, r.ADRCVIS, r.VISITDATE AS REGISTRY_DATE, c1.* EXCLUDE (ID, RID, VISCODE), a1.MEMWORS
  FROM registry r JOIN roster ON r.RID = roster.RID
  LEFT JOIN c1 ON r.RID = c1.RID AND r.VISCODE = c1.VISCODE
  LEFT JOIN a1 ON r.RID = a1.RID AND r.VISCODE = a1.VISCODE
  WHERE r.VISCODE IS NOT NULL AND r.ADRCVIS IS NOT NULL AND roster.REGTRYID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY roster.REGTRYID, r.ADRCVIS ORDER BY r.ID DESC) = 1
),
patches AS (
  SELECT m.id AS patch_id, ADRCVIS, MMSE AS new_mmse, MOCATOTS, XPBS01DTO,
    CASE WHEN MEMWORS IS NULL THEN NULL ELSE CASE MEMWORS WHEN 0 THEN 'No' WHEN 1 THEN 'Yes, but this does not worry me' WHEN 2 THEN 'Yes, and this worries me' WHEN 9 THEN 'Don''t know / Prefer not to answer' ELSE 'Unknown' END END AS memory,
    CASE
    WHEN regexp_full_match(REGISTRY_DATE, '\d{4}-\d{2}-\d{2}') THEN CAST(strptime(REGISTRY_DATE, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(REGISTRY_DATE, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(strptime(REGISTRY_DATE, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(REGISTRY_DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(strptime(REGISTRY_DATE, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(REGISTRY_DATE, '\d{1,2}/\d{1,2}/\d{2}') THEN make_date(
      CASE WHEN CAST(split_part(REGISTRY_DATE, '/', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + CAST(split_part(REGISTRY_DATE, '/', 3) AS INTEGER),
      CAST(split_part(REGISTRY_DATE, '/', 1) AS INTEGER), CAST(split_part(REGISTRY_DATE, '/', 2) AS INTEGER))
  END AS registry_day,
    CASE
    WHEN regexp_full_match(VISITDATE, '\d{4}-\d{2}-\d{2}') THEN CAST(strptime(VISITDATE, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(VISITDATE, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(strptime(VISITDATE, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(VISITDATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(strptime(VISITDATE, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(VISITDATE, '\d{1,2}/\d{1,2}/\d{2}') THEN make_date(
      CASE WHEN CAST(split_part(VISITDATE, '/', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + CAST(split_part(VISITDATE, '/', 3) AS INTEGER),
      CAST(split_part(VISITDATE, '/', 1) AS INTEGER), CAST(split_part(VISITDATE, '/', 2) AS INTEGER))
  END AS test_day,
    CASE WHEN MOCARECN <> 88 AND MOCARECR <> 88 THEN 3 * MOCARECN + 2 * MOCARECC + MOCARECR END AS memory_index
  FROM visits JOIN (SELECT id, adrc_long_id FROM tbl_subject) m ON m.adrc_long_id = visits.REGTRYID
)
SELECT subject_id, yr_in_study, coalesce(memory, contact_memory_prob) AS contact_memory_prob,
  coalesce(registry_day, contact_memory_prob_onset_yr) AS contact_memory_prob_onset_yr,
  coalesce(new_mmse, mmse) AS mmse, coalesce(test_day, mmse_date) AS mmse_date,
  coalesce(MOCATOTS, moca) AS moca, coalesce(test_day, moca_date) AS moca_date,
  coalesce(XPBS01DTO, drs) AS drs, coalesce(test_day, drs_date) AS drs_date, coalesce(memory_index, moca_mis) AS moca_mis
FROM tbl_visits LEFT JOIN patches ON subject_id = patch_id AND yr_in_study = ADRCVIS
