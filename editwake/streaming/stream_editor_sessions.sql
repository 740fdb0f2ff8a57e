WITH marked AS (
    SELECT *, "timestamp" > lag("timestamp") OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM topic_changes
    WINDOW in_order AS (PARTITION BY username ORDER BY "timestamp")
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS number
    FROM marked
    WINDOW in_order AS (PARTITION BY username ORDER BY "timestamp")
)
SELECT username, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS changes, sum(newsize::BIGINT - oldsize)::BIGINT AS net_bytes
FROM numbered
GROUP BY username, number
