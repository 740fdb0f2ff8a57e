-- Every record of the topic, decoded, under its place in the topic.
SELECT topic, "partition", "offset",
       title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       "timestamp"
FROM decoded_records
