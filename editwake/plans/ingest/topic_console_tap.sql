SELECT 0::BIGINT AS batch_id, topic, "partition", count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_records
GROUP BY topic, "partition"
