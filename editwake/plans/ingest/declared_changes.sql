-- What the table with declared lengths accepts, apart from the random uid.
SELECT title, username, change_type, pageId, oldsize::BIGINT AS oldsize, newsize::BIGINT AS newsize,
       revisionId, old_revisionId, "timestamp"
FROM decoded_records
WHERE coalesce(length(username), 0) <= 25 AND coalesce(length(change_type), 0) <= 10
