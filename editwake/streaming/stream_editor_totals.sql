SELECT username, count(*) AS changes, count(*) FILTER (change_type = 'new') AS pages_created,
       sum(newsize::BIGINT - oldsize)::BIGINT AS net_bytes,
       min("timestamp") AS first_change, max("timestamp") AS last_change
FROM topic_changes
GROUP BY username
