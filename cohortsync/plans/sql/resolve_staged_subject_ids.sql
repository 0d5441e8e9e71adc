-- Staged registry ids with their master ids.
SELECT DISTINCT s.adrc_long_id, m.id AS subject_id FROM staged_subjects s JOIN tbl_subject m ON s.adrc_long_id = m.adrc_long_id
