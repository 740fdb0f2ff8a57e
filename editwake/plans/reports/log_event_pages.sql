WITH sightings AS (
    FROM (
        SELECT pageId, title, "timestamp" FROM stored_changes WHERE change_type IN ('edit', 'new')
        UNION
        SELECT pageId, if(log_type = 'move', target_title, title), "timestamp" FROM log_entries
    )
    WHERE pageId > 0 AND title IS NOT NULL AND "timestamp" IS NOT NULL
), seen AS (
    SELECT logid, log_action, e.title, e.timestamp, s.pageId AS page, s.timestamp AS seen_at
    FROM (SELECT DISTINCT * FROM log_entries WHERE coalesce(pageId, 0) = 0) AS e
    LEFT JOIN sightings AS s ON s.title = e.title AND s.timestamp <= e.timestamp
    QUALIFY row_number() OVER (PARTITION BY logid ORDER BY s.timestamp DESC, s.pageId DESC) = 1
), judged AS (
    SELECT *, CASE
        WHEN seen_at IS NULL THEN 'unknown'
        WHEN EXISTS (FROM sightings AS s WHERE s.pageId = page AND s.title <> seen.title
                     AND s.timestamp > seen_at AND s.timestamp <= seen.timestamp) THEN 'moved'
        WHEN EXISTS (FROM log_entries AS d WHERE d.log_action = 'delete' AND d.title = seen.title
                     AND d.timestamp >= seen_at AND d.timestamp < seen.timestamp) THEN 'deleted'
        ELSE 'resolved' END AS outcome
    FROM seen
)
SELECT logid, log_action, title, "timestamp", outcome,
       if(outcome = 'resolved', page, NULL) AS pageId, seen_at
FROM judged
