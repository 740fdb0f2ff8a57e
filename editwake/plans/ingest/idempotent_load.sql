SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       md5(concat_ws(':', topic, "partition", "offset"))::UUID::VARCHAR AS uid, "timestamp"
FROM decoded_records
