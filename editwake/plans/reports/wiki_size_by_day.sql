WITH days AS (
    SELECT unnest(generate_series(min("timestamp")::DATE, max("timestamp")::DATE, INTERVAL 1 DAY))
               ::DATE AS day
    FROM table_edits
), sizes AS (
    SELECT day, pageId, last(newsize ORDER BY "timestamp", revisionId, newsize) AS size
    FROM days JOIN table_edits ON "timestamp"::DATE <= day
    GROUP BY ALL
)
SELECT day, count(*) AS pages, sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (size = 0) AS empty_pages
FROM sizes
GROUP BY day
