SELECT day, change_type,
       (row_number() OVER (stratum ORDER BY md5(pageId || ':' || revisionId), pageId, revisionId))
           ::INTEGER AS draw,
       pageId, revisionId, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM (SELECT DISTINCT "timestamp"::DATE AS day, change_type, pageId, revisionId FROM table_edits)
WINDOW stratum AS (PARTITION BY day, change_type)
QUALIFY draw <= 20
