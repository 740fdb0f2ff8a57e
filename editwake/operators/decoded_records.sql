-- Every topic record with the nine fields of its message.
WITH texts AS (
    SELECT topic, "partition", "offset", value, try(decode(value)) AS text,
           make_timestamp(epoch_us("timestamp")) AS record_time
    FROM topic_records
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS message FROM texts
)
SELECT topic, "partition", "offset", value, record_time, message,
       coalesce(message ->> 'time_stamp', message ->> 'time') AS time_text,
       message ->> 'title' AS title,
       message ->> 'username' AS username,
       message ->> 'change_type' AS change_type,
       try_cast(regexp_extract(message -> 'pageId', '^-?\d+$') AS BIGINT) AS pageId,
       try_cast(regexp_extract(message -> 'oldsize', '^-?\d+$') AS INTEGER) AS oldsize,
       try_cast(regexp_extract(message -> 'newsize', '^-?\d+$') AS INTEGER) AS newsize,
       try_cast(regexp_extract(message -> 'revisionId', '^-?\d+$') AS BIGINT) AS revisionId,
       try_cast(regexp_extract(message -> 'old_revisionId', '^-?\d+$') AS BIGINT) AS old_revisionId,
       CASE WHEN regexp_matches(time_text, 'T.*[+-]')
            THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
            ELSE try_cast(time_text AS TIMESTAMP) END AS "timestamp"
FROM objects
