SELECT "timestamp"::DATE AS day,
       (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, pageId))::INTEGER AS rank,
       pageId, last(title ORDER BY "timestamp", revisionId, title) AS title, count(*) AS edits,
       count(DISTINCT username) AS editors, sum(newsize - oldsize)::BIGINT AS net_bytes
FROM table_edits
GROUP BY day, pageId
QUALIFY rank <= 10
