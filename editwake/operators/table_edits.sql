-- The distinct complete edits in the stored table.
SELECT * FROM table_changes WHERE change_type IN ('edit', 'new')
