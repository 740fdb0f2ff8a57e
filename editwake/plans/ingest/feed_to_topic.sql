SELECT 'recent_changes' AS topic, title, "time", username, change_type, pageId, oldsize, newsize,
       revisionId, old_revisionId
FROM feed_entries
WHERE "position" = 0 AND usable
