WITH kept AS (
    SELECT topic, "partition",
           max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset")
               - epoch_us("timestamp") AS lateness
    FROM decoded_records
    WHERE "timestamp" IS NOT NULL
)
SELECT topic, "partition", allowed_seconds, count(*) AS records,
       count(*) FILTER (lateness > allowed_seconds::BIGINT * 1000000) AS late_records
FROM (SELECT *, unnest([0, 10, 600, 3600, 86400]) AS allowed_seconds FROM kept)
GROUP BY ALL
