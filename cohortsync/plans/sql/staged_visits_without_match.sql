-- Staged subjects whose study year matches no visit row.
SELECT DISTINCT s.adrc_long_id, m.id AS subject_id, s.yr_in_study
FROM staged_subjects s JOIN tbl_subject m ON s.adrc_long_id = m.adrc_long_id
WHERE NOT EXISTS (SELECT 1 FROM tbl_visits v WHERE v.subject_id = m.id AND v.yr_in_study = s.yr_in_study)
