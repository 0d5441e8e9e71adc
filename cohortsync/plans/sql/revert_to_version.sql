-- A restore adds and removes no rows: each table keeps its row count.
SELECT 'tbl_subject' AS table_name, count(*) AS n_rows FROM tbl_subject
UNION ALL
SELECT 'tbl_subject_screen' AS table_name, count(*) AS n_rows FROM tbl_subject_screen
UNION ALL
SELECT 'tbl_recruitment' AS table_name, count(*) AS n_rows FROM tbl_recruitment
UNION ALL
SELECT 'tbl_subject_contacts' AS table_name, count(*) AS n_rows FROM tbl_subject_contacts
UNION ALL
SELECT 'tbl_visits' AS table_name, count(*) AS n_rows FROM tbl_visits
