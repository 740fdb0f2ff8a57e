WITH creations AS (
    SELECT pageId, title, username AS creator, "timestamp" AS created_at,
           "timestamp" + INTERVAL 24 HOUR AS deadline
    FROM topic_edits
    WHERE change_type = 'new'
    QUALIFY row_number() OVER (
        PARTITION BY pageId ORDER BY "timestamp", revisionId, username, title
    ) = 1
)
SELECT pageId, creations.title, creator, created_at, count(*) AS own_edits
FROM creations JOIN topic_edits USING (pageId)
WHERE "timestamp" BETWEEN created_at AND deadline
  AND deadline <= (SELECT max("timestamp") FROM topic_edits)
GROUP BY ALL
HAVING bool_and(username = creator)
