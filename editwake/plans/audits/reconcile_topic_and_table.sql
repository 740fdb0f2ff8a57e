WITH copies AS (
    SELECT * EXCLUDE (uid), true AS is_stored FROM stored_changes
    UNION ALL
    SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
           "timestamp", false
    FROM decoded_records
), changes AS (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS kept,
           count(*) FILTER (NOT is_stored) AS sent
    FROM copies
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT "timestamp"::DATE AS day,
       count(*) FILTER (kept > 0 AND sent > 0) AS in_both,
       count(*) FILTER (kept = 0) AS topic_only,
       count(*) FILTER (sent = 0) AS table_only,
       sum(greatest(kept - 1, 0))::BIGINT AS extra_stored,
       sum(greatest(sent - 1, 0))::BIGINT AS extra_sent
FROM changes
GROUP BY day
