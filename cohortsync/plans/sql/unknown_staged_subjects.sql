-- Staged registry ids the master does not know.
SELECT adrc_long_id, count(*) AS n_rows FROM staged_subjects
WHERE adrc_long_id NOT IN (SELECT adrc_long_id FROM tbl_subject)
GROUP BY adrc_long_id
