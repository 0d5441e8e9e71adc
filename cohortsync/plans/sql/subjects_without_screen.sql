-- Master subjects without a screening row.
SELECT id, adrc_long_id FROM tbl_subject m
WHERE NOT EXISTS (SELECT 1 FROM tbl_subject_screen s WHERE s.subject_id = m.id)
