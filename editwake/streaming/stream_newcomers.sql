SELECT username, "timestamp" AS first_change, revisionId, pageId, change_type,
       EXISTS (FROM stored_changes AS known WHERE known.pageId = sent.pageId) AS page_known
FROM topic_changes AS sent ANTI JOIN stored_changes USING (username)
QUALIFY row_number() OVER (
    PARTITION BY username ORDER BY "timestamp", revisionId, pageId, change_type
) = 1
