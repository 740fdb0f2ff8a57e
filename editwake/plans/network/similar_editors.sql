WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY username) AS pages
    FROM (SELECT DISTINCT username, pageId FROM table_edits)
    QUALIFY pages >= 5
)
SELECT a.username AS editor_a, b.username AS editor_b, count(*) AS shared_pages,
       count(*) / (a.pages + b.pages - count(*)) AS similarity
FROM links AS a JOIN links AS b ON a.pageId = b.pageId AND a.username < b.username
GROUP BY a.username, b.username, a.pages, b.pages
HAVING similarity >= 0.5
