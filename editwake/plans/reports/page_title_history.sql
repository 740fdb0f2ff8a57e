WITH marked AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER in_order AS renamed
    FROM table_edits
    WINDOW in_order AS (PARTITION BY pageId ORDER BY "timestamp", revisionId, title)
), numbered AS (
    SELECT *, (count(*) FILTER (renamed) OVER in_order)::INTEGER AS version
    FROM marked
    WINDOW in_order AS (PARTITION BY pageId ORDER BY "timestamp", revisionId, title)
)
SELECT pageId, version, title, min("timestamp") AS valid_from,
       lead(min("timestamp")) OVER (PARTITION BY pageId ORDER BY version) AS valid_to,
       count(*) AS edits
FROM numbered
GROUP BY pageId, version, title
