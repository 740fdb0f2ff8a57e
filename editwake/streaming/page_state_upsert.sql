SELECT pageId, title, username, newsize AS size, revisionId, "timestamp",
       min("timestamp") OVER (PARTITION BY pageId) AS first_edit_at
FROM (FROM table_edits UNION FROM topic_edits)
QUALIFY row_number() OVER (
    PARTITION BY pageId
    ORDER BY "timestamp" DESC, revisionId DESC, newsize DESC, username DESC, title DESC
) = 1
