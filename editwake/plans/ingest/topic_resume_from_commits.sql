SELECT topic, "partition", "offset",
       title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
       "timestamp"
FROM decoded_records
LEFT JOIN (
    SELECT topic, "partition", arg_max(next_offset, epoch_id) AS next_offset
    FROM consumer_commits
    GROUP BY ALL
) USING (topic, "partition")
WHERE next_offset IS NULL OR "offset" >= next_offset
