SELECT topic, date_trunc('hour', record_time) AS hour, count(*) AS records,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) FILTER (
           title IS NULL OR username IS NULL OR change_type IS NULL OR pageId IS NULL
           OR oldsize IS NULL OR newsize IS NULL OR revisionId IS NULL
           OR old_revisionId IS NULL OR "timestamp" IS NULL
       ) AS incomplete,
       count(*) FILTER (record_time > "timestamp" + INTERVAL 10 MINUTE) AS late,
       max("timestamp") AS newest_event
FROM decoded_records
GROUP BY ALL
