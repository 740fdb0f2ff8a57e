WITH RECURSIVE links AS (
    SELECT DISTINCT username, pageId FROM table_edits
), passes AS (
    SELECT username, pageId, false AS settled FROM links
    UNION ALL
    SELECT username, pageId, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY username) >= 3
                  AND count(*) OVER (PARTITION BY pageId) >= 3 AS stays
        FROM passes
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT username, count(*) AS core_pages,
       (SELECT count(*) FROM links WHERE links.username = passes.username) AS pages
FROM passes
WHERE settled
GROUP BY username
