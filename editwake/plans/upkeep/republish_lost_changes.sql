SELECT *
FROM (SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
             "timestamp"
      FROM feed_entries)
WHERE COLUMNS(*) IS NOT NULL
EXCEPT
SELECT * FROM topic_changes
