SELECT time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(back) AS window_start, pageId,
       count(*) AS edits, count(DISTINCT username) AS editors,
       sum(newsize::BIGINT - oldsize)::BIGINT AS net_bytes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM topic_edits)
GROUP BY ALL
HAVING editors >= 3
