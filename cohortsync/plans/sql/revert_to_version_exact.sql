-- All merges undone: per row key the images of the earliest run, where they are as many as rows.
WITH rows_now AS (
  SELECT 'tbl_subject' AS table_name, id AS subject_id, * EXCLUDE (id) FROM tbl_subject
  UNION ALL BY NAME SELECT 'tbl_subject_screen' AS table_name, * FROM tbl_subject_screen
  UNION ALL BY NAME SELECT 'tbl_recruitment' AS table_name, * FROM tbl_recruitment
  UNION ALL BY NAME SELECT 'tbl_subject_contacts' AS table_name, id AS contact_id, * EXCLUDE (id) FROM tbl_subject_contacts
  UNION ALL BY NAME SELECT 'tbl_visits' AS table_name, * FROM tbl_visits
),
keyed AS (
  SELECT *, concat_ws('|', table_name, coalesce(subject_id::VARCHAR, '-'), coalesce(contact_id::VARCHAR, '-'), coalesce(yr_in_study::VARCHAR, '-')) AS k FROM rows_now
),
images AS (
  SELECT *, concat_ws('|', table_name, coalesce(subject_id::VARCHAR, '-'), coalesce(contact_id::VARCHAR, '-'), coalesce(yr_in_study::VARCHAR, '-')) AS k FROM row_images
),
earliest AS (SELECT * FROM images QUALIFY migration_id = min(migration_id) OVER (PARTITION BY k)),
plan AS (
  SELECT k FROM (SELECT k, count(*) AS n FROM keyed GROUP BY k)
  JOIN (SELECT k, count(*) FILTER (NOT inserted) AS images FROM earliest GROUP BY k) USING (k)
  WHERE images = 0 OR images = n
)
SELECT * EXCLUDE (migration_id, archived_at, inserted) FROM (SELECT * FROM row_images LIMIT 0)
UNION ALL BY NAME SELECT * EXCLUDE (k) FROM keyed WHERE k NOT IN (SELECT k FROM plan)
UNION ALL BY NAME SELECT * EXCLUDE (k, migration_id, archived_at, inserted) FROM earliest WHERE NOT inserted AND k IN (SELECT k FROM plan)
