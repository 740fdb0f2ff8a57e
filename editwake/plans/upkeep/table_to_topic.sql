SELECT title, strftime("timestamp", '%Y-%m-%dT%H:%M:%SZ') AS "time", username, change_type, pageId,
       oldsize, newsize, revisionId, old_revisionId,
       'title,time,username,change_type,pageId,oldsize,newsize,revisionId,old_revisionId'
           AS json_keys
FROM (SELECT DISTINCT * FROM stored_changes)
WHERE coalesce(title, username, change_type) IS NOT NULL OR "timestamp" IS NOT NULL
   OR coalesce(pageId, oldsize, newsize, revisionId, old_revisionId) IS NOT NULL
