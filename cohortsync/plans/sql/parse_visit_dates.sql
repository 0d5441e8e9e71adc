-- Neuropsychology visit dates parsed from their text formats; two-digit years pivot at 70.
WITH c AS (
  SELECT ID, VISITDATE,
    CASE WHEN VISITDATE IS NULL OR VISITDATE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISITDATE END AS t
  FROM uds_c1npsyb
)
SELECT ID, VISITDATE,
  CASE
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(strptime(t, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(strptime(t, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{2}') THEN make_date(
      CASE WHEN CAST(split_part(t, '/', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + CAST(split_part(t, '/', 3) AS INTEGER),
      CAST(split_part(t, '/', 1) AS INTEGER), CAST(split_part(t, '/', 2) AS INTEGER))
  END AS visit_date
FROM c
