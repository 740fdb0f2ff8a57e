SELECT hex(key) AS key_hex, hex(value) AS value_hex, topic, "partition", "offset",
       make_timestamp(epoch_us("timestamp")) AS "timestamp", timestampType
FROM topic_records
