-- Highest study year per subject.
SELECT subject_id, max(yr_in_study) AS max_yr FROM tbl_visits GROUP BY subject_id
