-- Per archived run: time, rows, subjects, and subjects archived more than once.
WITH per_subject AS (
  SELECT migration_id, subject_id, count(*) AS n, max(archived_at) AS last_at
  FROM version_control GROUP BY migration_id, subject_id
)
SELECT migration_id, max(last_at) AS archived_at, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_subjects,
  count(*) FILTER (WHERE n > 1)::BIGINT AS n_subjects_repeated
FROM per_subject GROUP BY migration_id
