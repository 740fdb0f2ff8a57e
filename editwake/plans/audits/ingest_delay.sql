WITH delays AS (
    SELECT record_time::DATE AS day,
           floor((epoch_us(record_time) - epoch_us("timestamp")) / 1000)::BIGINT AS delay
    FROM decoded_records
    WHERE "timestamp" IS NOT NULL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY day ORDER BY delay) AS reached,
           count(*) OVER (PARTITION BY day) AS n
    FROM delays
)
SELECT day, count(*) AS records,
       min(delay) FILTER (reached >= 50 * n) AS p50_ms,
       min(delay) FILTER (reached >= 95 * n) AS p95_ms,
       min(delay) FILTER (reached >= 99 * n) AS p99_ms,
       max(delay) AS max_ms,
       count(*) FILTER (delay > 3600000) AS over_hour,
       count(*) FILTER (delay < 0) AS negative
FROM ranked
GROUP BY day
