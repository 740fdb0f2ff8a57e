WITH RECURSIVE links AS (
    SELECT DISTINCT username, pageId FROM table_edits
), lowest (username, component) USING KEY (username) AS (
    SELECT username, min(pageId) FROM links GROUP BY username
    UNION ALL
    SELECT theirs.username, min(lowest.component)
    FROM lowest
    JOIN links AS ours USING (username)
    JOIN links AS theirs USING (pageId)
    JOIN recurring.lowest AS so_far ON so_far.username = theirs.username
    WHERE lowest.component < so_far.component
    GROUP BY theirs.username
), circles AS (
    SELECT component, count(DISTINCT username) AS editors, count(DISTINCT pageId) AS pages
    FROM lowest JOIN links USING (username)
    GROUP BY component
)
SELECT username, component, editors, pages FROM lowest JOIN circles USING (component)
