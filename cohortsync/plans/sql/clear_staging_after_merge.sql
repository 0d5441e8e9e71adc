-- Staging after a successful merge: no rows, same columns.
SELECT * FROM staged_subjects WHERE false
