SELECT * EXCLUDE (uid), min(uid) AS uid, count(*) AS copies
FROM stored_changes
WHERE coalesce(title, username, change_type) IS NOT NULL OR "timestamp" IS NOT NULL
   OR coalesce(pageId, oldsize, newsize, revisionId, old_revisionId) IS NOT NULL
GROUP BY ALL
