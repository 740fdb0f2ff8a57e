SELECT b.pageId, least(a.username, b.username) AS editor_a,
       greatest(a.username, b.username) AS editor_b,
       count(DISTINCT b.revisionId) FILTER (b.username < a.username) AS undos_by_a,
       count(DISTINCT b.revisionId) FILTER (b.username > a.username) AS undos_by_b,
       min(b."timestamp") AS first_undo, max(b."timestamp") AS last_undo
FROM table_edits AS a
JOIN table_edits AS b
    ON b.pageId = a.pageId AND b.old_revisionId = a.revisionId AND b.newsize = a.oldsize
WHERE a.username <> b.username AND a.oldsize <> a.newsize
GROUP BY ALL
HAVING undos_by_a >= 2 AND undos_by_b >= 2
