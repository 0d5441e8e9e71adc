-- Float columns whose non-NULL values are all whole.
SELECT 'cdrglob' AS column_name, coalesce(bool_and(cdrglob = floor(cdrglob)), true) AS all_whole FROM staged_subjects
