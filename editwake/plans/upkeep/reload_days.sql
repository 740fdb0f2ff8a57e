SELECT * EXCLUDE (uid), 'stored' AS origin
FROM stored_changes
WHERE "timestamp" IS NULL OR "timestamp"::DATE NOT BETWEEN '2024-09-24' AND '2024-09-26'
UNION ALL
SELECT *, 'topic' FROM topic_changes WHERE "timestamp"::DATE BETWEEN '2024-09-24' AND '2024-09-26'
