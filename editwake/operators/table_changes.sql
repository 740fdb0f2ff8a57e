-- The distinct complete changes in the stored table.
SELECT DISTINCT * EXCLUDE (uid) FROM stored_changes WHERE COLUMNS(*) IS NOT NULL
