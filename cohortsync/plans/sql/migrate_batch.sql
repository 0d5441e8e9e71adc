-- Row counts a merge writes: patched tables keep their rows, screening gains the inserted
-- rows, history gains one row per staged subject and child combination, staging is empty.
WITH staged_master AS (
  SELECT id FROM tbl_subject WHERE adrc_long_id IN (SELECT adrc_long_id FROM staged_subjects)
),
screens AS (SELECT subject_id, count(*) AS n FROM tbl_subject_screen GROUP BY subject_id),
recruits AS (SELECT subject_id, count(*) AS n FROM tbl_recruitment GROUP BY subject_id),
latest_year AS (
  SELECT v.subject_id, count(*) AS n FROM tbl_visits v
  JOIN (SELECT subject_id, max(yr_in_study) AS y FROM tbl_visits WHERE subject_id IS NOT NULL GROUP BY subject_id) m
    ON v.subject_id = m.subject_id AND v.yr_in_study = m.y
  GROUP BY v.subject_id
),
inserted AS (
  SELECT count(DISTINCT m.id) AS n FROM staged_master m
  WHERE m.id NOT IN (SELECT subject_id FROM tbl_subject_screen WHERE subject_id IS NOT NULL)
)
SELECT 'tbl_subject' AS table_name, (SELECT count(*) FROM tbl_subject) AS n_rows
UNION ALL SELECT 'tbl_subject_screen', (SELECT count(*) FROM tbl_subject_screen) + (SELECT n FROM inserted)
UNION ALL SELECT 'tbl_recruitment', (SELECT count(*) FROM tbl_recruitment)
UNION ALL SELECT 'tbl_subject_contacts', (SELECT count(*) FROM tbl_subject_contacts)
UNION ALL SELECT 'tbl_visits', (SELECT count(*) FROM tbl_visits)
UNION ALL SELECT 'version_control_new', (
  SELECT sum(coalesce(s.n, 1) * coalesce(r.n, 1) * coalesce(v.n, 1))::BIGINT
  FROM staged_master m
  LEFT JOIN screens s ON m.id = s.subject_id
  LEFT JOIN recruits r ON m.id = r.subject_id
  LEFT JOIN latest_year v ON m.id = v.subject_id
)
UNION ALL SELECT 'staged_subjects', 0
