WITH verdicts AS (
    SELECT revisionId, avg(damaging::INTEGER) > 0.5 AS damaging
    FROM (SELECT DISTINCT * FROM revision_labels)
    GROUP BY revisionId
    HAVING avg(damaging::INTEGER) <> 0.5
), revisions AS (
    SELECT a."timestamp"::DATE AS day, damaging,
           min(epoch_us(b."timestamp") - epoch_us(a."timestamp")) / 1e6 AS seconds
    FROM table_edits AS a
    JOIN verdicts USING (revisionId)
    LEFT JOIN table_edits AS b
        ON b.pageId = a.pageId AND b.old_revisionId = a.revisionId AND b.newsize = a.oldsize
       AND b.newsize <> a.newsize AND b.username <> a.username AND b."timestamp" >= a."timestamp"
    GROUP BY day, damaging, a.pageId, a.revisionId
)
SELECT day, damaging, count(*) AS revisions, count(seconds) AS undone,
       count(*) FILTER (seconds <= 60) AS within_minute,
       count(*) FILTER (seconds <= 3600) AS within_hour
FROM revisions
GROUP BY day, damaging
