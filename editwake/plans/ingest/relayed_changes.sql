-- What reaches the table from the landed responses, apart from the random uid.
SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       "timestamp"
FROM feed_entries
WHERE "position" = 0 AND usable
