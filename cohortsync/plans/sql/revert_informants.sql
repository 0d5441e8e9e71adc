-- Every informant's relationship restored from version 1.
WITH v AS (SELECT * FROM version_control WHERE migration_id = 1),
cand AS (SELECT m.id AS mid, v.*, (v.subject_id = m.id) AS own FROM tbl_subject m JOIN v ON v.adrc_long_id = m.adrc_long_id),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY own DESC) AS rn FROM cand) WHERE rn = 1)
SELECT c.id, c.subject_id, c.contact_type,
  CASE WHEN p.mid IS NOT NULL AND c.contact_type = 'Informant' THEN p.relationship_with_subject ELSE c.relationship_with_subject END AS relationship_with_subject
FROM tbl_subject_contacts c LEFT JOIN pick p ON c.subject_id = p.mid
