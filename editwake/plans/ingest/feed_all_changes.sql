SELECT DISTINCT poll_id, "position",
       title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       "timestamp"
FROM feed_entries
WHERE usable
