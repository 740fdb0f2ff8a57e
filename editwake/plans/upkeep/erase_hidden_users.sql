WITH marked AS (
    SELECT *, coalesce(change_type, 'edit') IN ('edit', 'new', 'categorize') AND EXISTS (
        FROM feed_entries AS e
        WHERE e.revisionId = s.revisionId AND e.revisionId > 0
          AND e.change_type IN ('edit', 'new', 'categorize')
          AND list_contains(json_keys(entry), 'userhidden')
    ) AS hidden
    FROM stored_changes AS s
)
SELECT * REPLACE (if(hidden, NULL, username) AS username) FROM marked
