WITH counts AS (
    SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS n FROM table_changes GROUP BY ALL
), hours AS (
    SELECT hour, coalesce(n, 0) AS changes
    FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts)
    LEFT JOIN counts USING (hour)
)
SELECT now.hour, now.changes, median(past.changes)::BIGINT AS baseline,
       CASE WHEN 4 * now.changes < baseline THEN 'drop'
            WHEN now.changes > 4 * greatest(baseline, 1) THEN 'spike'
            ELSE 'normal' END AS status
FROM hours AS now
JOIN hours AS past ON date_diff('hour', past.hour, now.hour) IN (24, 48, 72, 96, 120, 144, 168)
GROUP BY now.hour, now.changes
HAVING count(*) = 7
