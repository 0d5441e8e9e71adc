-- Visit rows of each subject's highest study year, ties kept.
SELECT v.* FROM tbl_visits v
JOIN (SELECT subject_id, max(yr_in_study) AS y FROM tbl_visits WHERE subject_id IS NOT NULL GROUP BY subject_id) m
  ON v.subject_id = m.subject_id AND v.yr_in_study = m.y
