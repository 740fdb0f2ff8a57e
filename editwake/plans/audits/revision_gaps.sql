SELECT child.pageId, child.old_revisionId AS missing_revisionId,
       max(earlier.revisionId) AS known_before, min(child.revisionId) AS needed_by,
       min(child."timestamp") AS noticed_at
FROM table_edits AS child
JOIN table_edits AS earlier
    ON earlier.pageId = child.pageId AND earlier.revisionId < child.old_revisionId
ANTI JOIN table_edits AS parent
    ON parent.pageId = child.pageId AND parent.revisionId = child.old_revisionId
WHERE child.old_revisionId > 0
GROUP BY ALL
