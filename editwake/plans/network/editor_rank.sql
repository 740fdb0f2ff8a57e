WITH RECURSIVE links AS (
    SELECT DISTINCT u.username AS source, v.username AS target
    FROM table_edits AS u
    JOIN table_edits AS v ON v.pageId = u.pageId AND v.revisionId = u.old_revisionId
    WHERE u.username <> v.username
), nodes AS (
    SELECT username, count(*) OVER () AS n,
           (SELECT count(*) FROM links WHERE source = username) AS follows,
           (SELECT count(*) FROM links WHERE target = username) AS followers
    FROM (SELECT DISTINCT username FROM table_edits)
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, username, n, follows, followers,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(follows = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score / follows) AS received
        FROM links JOIN scores ON username = source
        GROUP BY target
    ) ON target = username
    WHERE step < 20
)
SELECT username, score, followers FROM scores WHERE step = 20
