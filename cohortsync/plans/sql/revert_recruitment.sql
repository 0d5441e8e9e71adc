-- Referral source and comments restored from version 1.
WITH v AS (SELECT * FROM version_control WHERE migration_id = 1),
cand AS (SELECT m.id AS mid, v.*, (v.subject_id = m.id) AS own FROM tbl_subject m JOIN v ON v.adrc_long_id = m.adrc_long_id),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY own DESC) AS rn FROM cand) WHERE rn = 1)
SELECT s.subject_id,
  CASE WHEN p.mid IS NOT NULL THEN p.referral_source_combo ELSE s.referral_source_combo END AS referral_source_combo,
  CASE WHEN p.mid IS NOT NULL THEN p.referral_comments ELSE s.referral_comments END AS referral_comments
FROM tbl_recruitment s LEFT JOIN pick p ON s.subject_id = p.mid
