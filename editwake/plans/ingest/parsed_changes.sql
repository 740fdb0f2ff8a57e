-- What a load of the whole topic stores, apart from the random uid.
SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       "timestamp"
FROM decoded_records
