-- Images of every row that the staged batch reaches, archived at 2020-01-01, with a mark for
-- each screening row that the merge will create.
WITH staged AS (SELECT DISTINCT m.id, s.yr_in_study FROM tbl_subject m JOIN staged_subjects s ON m.adrc_long_id = s.adrc_long_id),
old AS (
  SELECT 'tbl_subject' AS table_name, false AS inserted, id AS subject_id, * EXCLUDE (id) FROM tbl_subject WHERE id IN (SELECT id FROM staged)
  UNION ALL BY NAME
  SELECT 'tbl_subject_screen' AS table_name, false AS inserted, * FROM tbl_subject_screen WHERE subject_id IN (SELECT id FROM staged)
  UNION ALL BY NAME
  SELECT 'tbl_subject_screen' AS table_name, true AS inserted, id AS subject_id FROM (SELECT DISTINCT id FROM staged)
  WHERE id NOT IN (SELECT subject_id FROM tbl_subject_screen WHERE subject_id IS NOT NULL)
  UNION ALL BY NAME
  SELECT 'tbl_recruitment' AS table_name, false AS inserted, * FROM tbl_recruitment WHERE subject_id IN (SELECT id FROM staged)
  UNION ALL BY NAME
  SELECT 'tbl_subject_contacts' AS table_name, false AS inserted, id AS contact_id, * EXCLUDE (id) FROM tbl_subject_contacts
  WHERE contact_type = 'Informant' AND subject_id IN (SELECT id FROM staged)
  UNION ALL BY NAME
  SELECT 'tbl_visits' AS table_name, false AS inserted, v.* FROM tbl_visits v
  WHERE EXISTS (SELECT 1 FROM staged s WHERE s.id = v.subject_id AND s.yr_in_study = v.yr_in_study)
)
SELECT * FROM (SELECT * FROM row_images LIMIT 0)
UNION ALL BY NAME
SELECT (SELECT CAST(coalesce(max(migration_id), 0) + 1 AS INTEGER) FROM version_control) AS migration_id, TIMESTAMP '2020-01-01' AS archived_at, * FROM old
