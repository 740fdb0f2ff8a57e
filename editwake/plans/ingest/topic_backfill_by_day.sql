SELECT topic, "partition", "offset", record_time,
       title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       "timestamp", "timestamp"::DATE AS event_day
FROM decoded_records
