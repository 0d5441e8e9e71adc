-- Master rows named by the staged batch.
SELECT * FROM tbl_subject WHERE adrc_long_id IN (SELECT adrc_long_id FROM staged_subjects)
