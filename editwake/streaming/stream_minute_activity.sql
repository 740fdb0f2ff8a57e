SELECT date_trunc('minute', "timestamp") AS minute, change_type, count(*) AS changes,
       sum(greatest(newsize::BIGINT - oldsize, 0))::BIGINT AS bytes_added,
       sum(greatest(oldsize::BIGINT - newsize, 0))::BIGINT AS bytes_removed
FROM topic_changes
GROUP BY ALL
