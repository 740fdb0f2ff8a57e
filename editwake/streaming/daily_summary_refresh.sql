SELECT "timestamp"::DATE AS day, change_type, count(*) AS changes,
       count(DISTINCT username) AS editors, count(DISTINCT nullif(pageId, 0)) AS pages,
       sum(newsize - oldsize)::BIGINT AS net_bytes
FROM (FROM table_changes UNION FROM topic_changes)
GROUP BY ALL
