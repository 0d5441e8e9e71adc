-- The next run id.
SELECT CAST(coalesce(max(migration_id), 0) + 1 AS INTEGER) AS migration_id FROM version_control
