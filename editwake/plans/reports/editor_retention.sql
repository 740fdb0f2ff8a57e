WITH active AS (
    SELECT DISTINCT username, date_trunc('week', "timestamp")::DATE AS week FROM table_changes
), expected AS (
    SELECT username, min(week) AS cohort_week,
           unnest(range(((SELECT max(week) FROM active) - min(week)) // 7 + 1))::INTEGER
               AS weeks_later
    FROM active
    GROUP BY username
)
SELECT cohort_week, weeks_later, count(*) AS cohort_size, count(week) AS active,
       count(week) / count(*) AS retention
FROM expected
LEFT JOIN active ON active.username = expected.username AND week = cohort_week + 7 * weeks_later
GROUP BY ALL
