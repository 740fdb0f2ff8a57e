WITH days AS (
    SELECT "timestamp"::DATE AS day, pageId, count(DISTINCT username) AS editors
    FROM table_edits
    GROUP BY ALL
)
SELECT now.*, coalesce(sum(past.editors), 0)::BIGINT AS prior_editors,
       now.editors / (1 + prior_editors / 7) AS score
FROM days AS now
LEFT JOIN days AS past ON past.pageId = now.pageId AND now.day - past.day BETWEEN 1 AND 7
WHERE now.day >= (SELECT min(day) + 7 FROM days)
GROUP BY now.day, now.pageId, now.editors
HAVING 7 * now.editors >= 21 + 3 * prior_editors
