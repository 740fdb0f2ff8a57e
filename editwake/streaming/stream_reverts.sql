SELECT DISTINCT b.pageId, b.revisionId, b.username, b."timestamp" AS undone_at,
       a.revisionId AS undone_revisionId, a.username AS undone_username,
       (epoch_us(b."timestamp") - epoch_us(a."timestamp")) // 1000000 AS seconds
FROM topic_edits AS a
JOIN topic_edits AS b
    ON b.pageId = a.pageId AND b.old_revisionId = a.revisionId AND b.newsize = a.oldsize
WHERE a.username <> b.username AND a.oldsize <> a.newsize
  AND b."timestamp" BETWEEN a."timestamp" AND a."timestamp" + INTERVAL 1 HOUR
