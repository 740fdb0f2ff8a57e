SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       "timestamp",
       count(*) AS copies, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM decoded_records
WHERE coalesce(title, username, change_type) IS NOT NULL OR "timestamp" IS NOT NULL
   OR coalesce(pageId, oldsize, newsize, revisionId, old_revisionId) IS NOT NULL
GROUP BY ALL
