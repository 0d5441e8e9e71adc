-- The staging file written by the export and read back: the same 41 columns as harmonisation.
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
a4a AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(TRTBIOMARK, -4) AS TRTBIOMARK,
    NULLIF(ADVEVENT, -4) AS ADVEVENT
  FROM uds_forms
  WHERE FORM = 'a4ard'
),
a2 AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(LANG, -4) AS LANG,
    NULLIF(INRELTO, -4) AS INRELTO
  FROM uds_forms
  WHERE FORM = 'a2infdemo'
),
registry AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(ADRCVIS, -4) AS ADRCVIS,
    CASE WHEN VISITDATE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISITDATE END AS VISITDATE
  FROM uds_forms
  WHERE FORM = 'registry'
),
b4 AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(CDRGLOB, -4) AS CDRGLOB
  FROM uds_forms
  WHERE FORM = 'b4cdr'
),
enroll AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    NULLIF(OLDADCID, -4) AS OLDADCID,
    NULLIF(PREVENRL, -4) AS PREVENRL
  FROM uds_forms
  WHERE FORM = 'naccenroll'
),
lhq AS (
  SELECT
    NULLIF(ID, -4) AS ID,
    NULLIF(RID, -4) AS RID,
    CASE WHEN VISCODE IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VISCODE END AS VISCODE,
    NULLIF(LANGEASIEST, -4) AS LANGEASIEST,
    NULLIF(ENGPRS, -4) AS ENGPRS,
    NULLIF(SPANPRS, -4) AS SPANPRS,
    CASE WHEN OTH1LANG IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE OTH1LANG END AS OTH1LANG,
    NULLIF(OTH1PRS, -4) AS OTH1PRS,
    CASE WHEN LANGSPAN IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LANGSPAN END AS LANGSPAN,
    CASE WHEN LANGENG IN ('-4', '-4.0', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LANGENG END AS LANGENG
  FROM uds_lhqrev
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
j1a AS (
  SELECT coalesce(j.RID, f.RID) AS RID, coalesce(j.VISCODE, f.VISCODE) AS VISCODE, j.* EXCLUDE (RID, VISCODE), f.ID AS a4a_id, f.TRTBIOMARK, f.ADVEVENT
  FROM j1 j FULL OUTER JOIN a4a f ON j.RID = f.RID AND j.VISCODE = f.VISCODE
),
j2 AS (
  SELECT coalesce(j1a.RID, m.RID) AS RID, j1a.* EXCLUDE (RID), m.ID AS a5_id, m.CANCERACTV, m.DIABETES, m.HEADINJURY, m.PSYCDIS, m.CBSTROKE
  FROM j1a FULL OUTER JOIN a5_latest m ON j1a.RID = m.RID
),
j2a AS (
  SELECT coalesce(j.RID, f.RID) AS RID, coalesce(j.VISCODE, f.VISCODE) AS VISCODE, j.* EXCLUDE (RID, VISCODE), f.ID AS a2_id, f.LANG, f.INRELTO
  FROM j2 j FULL OUTER JOIN a2 f ON j.RID = f.RID AND j.VISCODE = f.VISCODE
),
j2b AS (
  SELECT coalesce(j.RID, f.RID) AS RID, coalesce(j.VISCODE, f.VISCODE) AS VISCODE, j.* EXCLUDE (RID, VISCODE), f.ID AS registry_id, f.ADRCVIS, f.VISITDATE AS REGISTRY_DATE
  FROM j2a j FULL OUTER JOIN registry f ON j.RID = f.RID AND j.VISCODE = f.VISCODE
),
j2c AS (
  SELECT coalesce(j.RID, f.RID) AS RID, coalesce(j.VISCODE, f.VISCODE) AS VISCODE, j.* EXCLUDE (RID, VISCODE), f.ID AS b4_id, f.CDRGLOB
  FROM j2b j FULL OUTER JOIN b4 f ON j.RID = f.RID AND j.VISCODE = f.VISCODE
),
j2d AS (
  SELECT coalesce(j.RID, f.RID) AS RID, j.* EXCLUDE (RID), f.ID AS enroll_id, f.OLDADCID, f.PREVENRL
  FROM j2c j FULL OUTER JOIN enroll f ON j.RID = f.RID
),
j2e AS (
  SELECT coalesce(j.RID, f.RID) AS RID, coalesce(j.VISCODE, f.VISCODE) AS VISCODE, j.* EXCLUDE (RID, VISCODE), f.ID AS lhq_id, f.LANGEASIEST, f.ENGPRS, f.SPANPRS, f.OTH1LANG, f.OTH1PRS, f.LANGSPAN, f.LANGENG
  FROM j2d j FULL OUTER JOIN lhq f ON j.RID = f.RID AND j.VISCODE = f.VISCODE
),
j3 AS (
  SELECT coalesce(j2e.RID, f.RID) AS RID, j2e.* EXCLUDE (RID), f.FHS01ETPR, f.FHS01ETSEC
  FROM j2e FULL OUTER JOIN flags f ON j2e.RID = f.RID
),
j4 AS (
  SELECT coalesce(j3.RID, r.RID) AS RID, j3.* EXCLUDE (RID), r.ID AS roster_id, r.REGTRYID, r.NACCID
  FROM j3 FULL OUTER JOIN roster r ON j3.RID = r.RID
),
ranked AS (
  SELECT *, CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) AS visit,
    row_number() OVER (PARTITION BY RID ORDER BY CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) DESC, a1_id DESC NULLS LAST, c1_id DESC NULLS LAST, a4a_id DESC NULLS LAST, a5_id DESC NULLS LAST, a2_id DESC NULLS LAST, registry_id DESC NULLS LAST, b4_id DESC NULLS LAST, enroll_id DESC NULLS LAST, lhq_id DESC NULLS LAST, roster_id DESC NULLS LAST) AS rn
  FROM j4
  WHERE VISCODE IS NOT NULL
),
cons AS (
SELECT RID, VISCODE, visit, REGTRYID, NACCID,
  GENDER, MARISTAT, BIRTHSEX, BIRTHYR, BIRTHMO, LVLEDUC, EDUC, RACE, PRIOCC, SERVED, MEMWORS, REFERSC, COMMENT,
  MMSELAN, MMSE, MOCATOTS, XPBS01DTO, VISITDATE, MOCARECN, MOCARECC, MOCARECR,
  CANCERACTV, DIABETES, HEADINJURY, PSYCDIS, CBSTROKE,
  FHS01ETPR, FHS01ETSEC,
  TRTBIOMARK, ADVEVENT, LANG, INRELTO, ADRCVIS, REGISTRY_DATE, CDRGLOB, OLDADCID, PREVENRL,
  LANGEASIEST, ENGPRS, SPANPRS, OTH1LANG, OTH1PRS, LANGSPAN, LANGENG
FROM ranked
WHERE rn = 1 AND REGTRYID IS NOT NULL
)
SELECT
  REGTRYID AS adrc_long_id,
  CASE WHEN TRTBIOMARK IS NULL THEN NULL ELSE CASE TRTBIOMARK WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ad_disease_modifying,
  CASE WHEN ADVEVENT IS NULL THEN NULL ELSE CASE ADVEVENT WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ad_symptomatic,
  CASE WHEN LANG IS NULL THEN NULL ELSE CASE LANG WHEN 1 THEN 'English' WHEN 2 THEN 'Spanish' WHEN 3 THEN 'Other' ELSE 'Unknown' END END AS demographic_language_caregiver,
  CASE WHEN MMSELAN IS NULL THEN NULL ELSE CASE MMSELAN WHEN 1 THEN 'English' WHEN 2 THEN 'Spanish' WHEN 3 THEN 'Other' ELSE 'Unknown' END END AS demographic_language_testing,
  CASE WHEN MARISTAT IS NULL THEN NULL ELSE CASE MARISTAT WHEN 1 THEN 'Married' WHEN 2 THEN 'Widowed' WHEN 3 THEN 'Divorced' WHEN 4 THEN 'Separated' WHEN 5 THEN 'Never married' WHEN 6 THEN 'Living as married' WHEN 8 THEN 'Other' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS demographic_marital_status_combo,
  CASE WHEN BIRTHSEX IS NULL THEN NULL ELSE CASE BIRTHSEX WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 8 THEN 'Prefer not to answer' WHEN 9 THEN 'Don''t know' ELSE 'Unknown' END END AS demographic_sex_at_birth,
  CASE WHEN BIRTHMO BETWEEN 1 AND 12 THEN make_date(BIRTHYR, BIRTHMO, 1) END AS dob,
  CASE WHEN LVLEDUC IS NULL THEN NULL ELSE CASE LVLEDUC WHEN 1 THEN 'Less than high school' WHEN 2 THEN 'High school or GED' WHEN 3 THEN 'Some college' WHEN 4 THEN 'Bachelor''s degree' WHEN 5 THEN 'Master''s degree' WHEN 6 THEN 'Doctorate' WHEN 9 THEN 'Don''t know' ELSE 'Unknown' END END AS education_highest,
  CASE WHEN RACE IS NULL THEN NULL ELSE [CAST(RACE AS VARCHAR)] END AS demographic_race,
  CASE WHEN CANCERACTV IS NULL THEN NULL ELSE CASE CANCERACTV WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_cancer,
  CASE WHEN DIABETES IS NULL THEN NULL ELSE CASE DIABETES WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_diabetes_insulindep,
  CASE WHEN HEADINJURY IS NULL THEN NULL ELSE CASE HEADINJURY WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_headtraum_wloss,
  CASE WHEN PSYCDIS IS NULL THEN NULL ELSE CASE PSYCDIS WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_psychiatric_dx,
  CASE WHEN CBSTROKE IS NULL THEN NULL ELSE CASE CBSTROKE WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS ms_stroke,
  NULLIF(PRIOCC, '') AS subject_occupation,
  CASE WHEN SERVED IS NULL THEN NULL ELSE CASE SERVED WHEN 1 THEN 'Yes' WHEN 2 THEN 'No' WHEN 9 THEN 'Unknown' ELSE 'Unknown' END END AS veteran,
  NULLIF(split_part(GENDER, ':', 1), '') AS demographic_gender,
  EDUC AS education_level,
  MMSE AS mmse,
  XPBS01DTO AS lst_drs,
  CAST(MOCATOTS AS VARCHAR) AS lst_moca,
  CASE WHEN MEMWORS IS NULL THEN NULL ELSE CASE MEMWORS WHEN 0 THEN 'No' WHEN 1 THEN 'Yes, but this does not worry me' WHEN 2 THEN 'Yes, and this worries me' WHEN 9 THEN 'Don''t know / Prefer not to answer' ELSE 'Unknown' END END AS contact_memory_prob,
  CASE WHEN REFERSC IS NULL THEN NULL ELSE CASE REFERSC WHEN 1 THEN 'Self-referral' WHEN 2 THEN 'Non-professional contact (spouse/partner, relative, friend, coworker, etc.)' WHEN 3 THEN 'ADC participant referral' WHEN 4 THEN 'ADC clinician, staff, or investigator referral' WHEN 5 THEN 'Nurse, doctor, or other health care provider' WHEN 6 THEN 'Other research study clinician/staff/investigator (non-ADC, e.g., ADNI, Women’s Health Initiative)' WHEN 8 THEN 'Other' WHEN 9 THEN 'Unknown' WHEN 90 THEN 'Promotora' ELSE 'Unknown' END END AS referral_source_combo,
  NULLIF(COMMENT, '') AS referral_comments,
  CASE WHEN INRELTO IS NULL THEN NULL ELSE CASE INRELTO WHEN 1 THEN 'Spouse/partner' WHEN 2 THEN 'Child' WHEN 3 THEN 'Sibling' WHEN 4 THEN 'Other relative' WHEN 5 THEN 'Friend/neighbor' WHEN 6 THEN 'Paid caregiver/provider' WHEN 7 THEN 'Other (specify)' ELSE 'Unknown' END END AS relationship_with_subject,
  CASE
    WHEN regexp_full_match(REGISTRY_DATE, '\d{4}-\d{2}-\d{2}') THEN CAST(strptime(REGISTRY_DATE, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(REGISTRY_DATE, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(strptime(REGISTRY_DATE, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(REGISTRY_DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(strptime(REGISTRY_DATE, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(REGISTRY_DATE, '\d{1,2}/\d{1,2}/\d{2}') THEN make_date(
      CASE WHEN CAST(split_part(REGISTRY_DATE, '/', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + CAST(split_part(REGISTRY_DATE, '/', 3) AS INTEGER),
      CAST(split_part(REGISTRY_DATE, '/', 1) AS INTEGER), CAST(split_part(REGISTRY_DATE, '/', 2) AS INTEGER))
  END AS visit_date,
  ADRCVIS AS yr_in_study,
  CASE
    WHEN regexp_full_match(VISITDATE, '\d{4}-\d{2}-\d{2}') THEN CAST(strptime(VISITDATE, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(VISITDATE, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(strptime(VISITDATE, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(VISITDATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(strptime(VISITDATE, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(VISITDATE, '\d{1,2}/\d{1,2}/\d{2}') THEN make_date(
      CASE WHEN CAST(split_part(VISITDATE, '/', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + CAST(split_part(VISITDATE, '/', 3) AS INTEGER),
      CAST(split_part(VISITDATE, '/', 1) AS INTEGER), CAST(split_part(VISITDATE, '/', 2) AS INTEGER))
  END AS c1_visit_date,
  CDRGLOB AS cdrglob,
  NULLIF(NACCID, '') AS naccid,
  CAST(PREVENRL AS VARCHAR) AS subject_status_adrc_xfer_name,
  CAST(OLDADCID AS VARCHAR) AS subject_status_adrc_xfer,
  CASE WHEN LANGEASIEST <> 3 THEN coalesce(CASE LANGEASIEST WHEN 1 THEN 'English' WHEN 2 THEN 'Spanish' WHEN 3 THEN 'Other' END, 'Unknown') ELSE OTH1LANG END AS demographic_language_1,
  CASE LANGEASIEST WHEN 1 THEN CASE ENGPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN 2 THEN CASE SPANPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN 3 THEN CASE OTH1PRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END END AS demographic_language_1_degree,
  CASE WHEN LANGEASIEST = 1 THEN LANGSPAN WHEN LANGEASIEST IN (2, 3) THEN LANGENG END AS demographic_language_2,
  CASE WHEN LANGEASIEST = 1 AND LANGSPAN IS NOT NULL THEN CASE SPANPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN LANGEASIEST IN (2, 3) THEN CASE ENGPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END END AS demographic_language_2_degree,
  CASE WHEN LANGEASIEST IN (1, 2) THEN OTH1LANG WHEN LANGEASIEST = 3 THEN LANGSPAN END AS demographic_language_3,
  CASE WHEN LANGEASIEST <> 3 THEN CASE OTH1PRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END WHEN LANGEASIEST = 3 AND LANGSPAN IS NOT NULL THEN CASE SPANPRS WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Almost None' WHEN 2 THEN 'Very Poor' WHEN 3 THEN 'Fair' WHEN 4 THEN 'Functional' WHEN 5 THEN 'Good' WHEN 6 THEN 'Very Good' WHEN 7 THEN 'Like Native' END END AS demographic_language_3_degree,
  CASE WHEN MOCARECN <> 88 AND MOCARECR <> 88 THEN 3 * MOCARECN + 2 * MOCARECC + MOCARECR END AS moca_mis,
  CASE WHEN FHS01ETPR = 1 OR FHS01ETSEC = 1 THEN 'Yes' WHEN FHS01ETPR = 0 OR FHS01ETSEC = 0 THEN 'No' ELSE 'Unknown' END AS ms_famhxad
FROM cons
