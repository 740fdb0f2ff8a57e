SELECT date_trunc('hour', "timestamp") AS hour, change_type, count(*) AS changes,
       count(DISTINCT username) AS editors, count(DISTINCT nullif(pageId, 0)) AS pages,
       sum(greatest(newsize - oldsize, 0))::BIGINT AS bytes_added,
       sum(greatest(oldsize - newsize, 0))::BIGINT AS bytes_removed
FROM table_changes
GROUP BY ALL
