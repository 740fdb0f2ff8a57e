WITH rated AS (
    SELECT username, "timestamp",
           count(*) OVER (
               PARTITION BY username ORDER BY epoch_us("timestamp") RANGE 59999999 PRECEDING
           ) AS rate
    FROM topic_edits
)
SELECT username, date_trunc('hour', "timestamp") AS hour, count(*) AS fast_edits,
       max(rate) AS peak_rate, min("timestamp") AS first_alert
FROM rated
WHERE rate >= 10
GROUP BY ALL
