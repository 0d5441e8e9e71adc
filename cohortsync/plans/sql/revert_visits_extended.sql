-- Memory-concern fields and the six scores and dates of the archived visit year restored
-- from version 1; among disagreeing archived rows the one with the largest values is used.
WITH v AS (SELECT * FROM version_control WHERE migration_id = 1),
cand AS (
  SELECT m.id AS mid, v.*, (v.subject_id = m.id) AS own
  FROM tbl_subject m JOIN v ON v.adrc_long_id = m.adrc_long_id
  WHERE v.yr_in_study IS NOT NULL
),
pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, yr_in_study ORDER BY own DESC, contact_memory_prob DESC NULLS LAST, contact_memory_prob_onset_yr DESC NULLS LAST, visits_mmse DESC NULLS LAST, visits_mmse_date DESC NULLS LAST, visits_moca DESC NULLS LAST, visits_moca_date DESC NULLS LAST, visits_drs DESC NULLS LAST, visits_drs_date DESC NULLS LAST) AS rn FROM cand
  ) WHERE rn = 1
)
SELECT t.subject_id, t.yr_in_study, CASE WHEN p.mid IS NOT NULL THEN p.contact_memory_prob ELSE t.contact_memory_prob END AS contact_memory_prob, CASE WHEN p.mid IS NOT NULL THEN p.contact_memory_prob_onset_yr ELSE t.contact_memory_prob_onset_yr END AS contact_memory_prob_onset_yr, CASE WHEN p.mid IS NOT NULL THEN p.visits_mmse ELSE t.mmse END AS mmse, CASE WHEN p.mid IS NOT NULL THEN p.visits_mmse_date ELSE t.mmse_date END AS mmse_date, CASE WHEN p.mid IS NOT NULL THEN p.visits_moca ELSE t.moca END AS moca, CASE WHEN p.mid IS NOT NULL THEN p.visits_moca_date ELSE t.moca_date END AS moca_date, CASE WHEN p.mid IS NOT NULL THEN p.visits_drs ELSE t.drs END AS drs, CASE WHEN p.mid IS NOT NULL THEN p.visits_drs_date ELSE t.drs_date END AS drs_date, t.moca_mis
FROM tbl_visits t LEFT JOIN pick p ON t.subject_id = p.mid AND t.yr_in_study = p.yr_in_study
