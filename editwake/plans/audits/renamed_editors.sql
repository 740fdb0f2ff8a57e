WITH named AS (
    SELECT username AS alias, "timestamp",
           min(username) OVER (
               PARTITION BY title, change_type, pageId, oldsize, newsize, revisionId,
                            old_revisionId, "timestamp"
           ) AS username
    FROM table_edits
)
SELECT username, alias, count(*) AS edits, max("timestamp") AS last_edit
FROM named
WHERE alias <> username
GROUP BY ALL
