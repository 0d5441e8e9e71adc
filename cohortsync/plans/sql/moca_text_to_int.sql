-- Staged MoCA text as an integer.
SELECT adrc_long_id, lst_moca, CAST(NULLIF(lst_moca, '') AS INTEGER) AS moca FROM staged_subjects
