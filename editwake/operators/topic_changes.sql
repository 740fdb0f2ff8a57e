-- The distinct complete changes on the topic.
SELECT DISTINCT *
FROM (SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
             "timestamp"
      FROM decoded_records)
WHERE COLUMNS(*) IS NOT NULL
