-- Staged global rating truncated toward zero.
SELECT adrc_long_id, cdrglob, CAST(trunc(cdrglob) AS INTEGER) AS cdr_code FROM staged_subjects
