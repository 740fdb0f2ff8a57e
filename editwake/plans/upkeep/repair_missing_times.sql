SELECT uid,
       CASE WHEN count(DISTINCT sent."timestamp") = 1 THEN min(sent."timestamp") END AS "timestamp",
       count(DISTINCT sent."timestamp") AS candidates
FROM stored_changes AS untimed
LEFT JOIN topic_changes AS sent
    USING (title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId)
WHERE untimed."timestamp" IS NULL
GROUP BY uid
