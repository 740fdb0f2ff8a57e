WITH fitting AS (
    FROM decoded_records
    WHERE coalesce(length(username), 0) <= 25 AND coalesce(length(change_type), 0) <= 10
)
SELECT topic, "partition", "offset", hex(r.key) AS key_hex, hex(r.value) AS value_hex,
       make_timestamp(epoch_us(r.timestamp)) AS record_time, f.topic IS NOT NULL AS loaded,
       title, username, change_type, pageId, oldsize::BIGINT AS oldsize, newsize::BIGINT AS newsize,
       revisionId, old_revisionId, f.timestamp
FROM topic_records AS r LEFT JOIN fitting AS f USING (topic, "partition", "offset")
