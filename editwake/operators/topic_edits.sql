-- The distinct complete edits on the topic.
SELECT * FROM topic_changes WHERE change_type IN ('edit', 'new')
