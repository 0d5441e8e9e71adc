-- Master rows joined to the latest version's history rows.
SELECT m.id, m.adrc_long_id, v.subject_id AS archived_subject_id, v.archived_at
FROM tbl_subject m JOIN version_control v ON m.adrc_long_id = v.adrc_long_id
WHERE v.migration_id = (SELECT max(migration_id) FROM version_control)
