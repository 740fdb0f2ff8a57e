WITH members AS (
    SELECT record_time, member.key AS json_key,
           CASE
               WHEN member.type = 'VARCHAR' THEN 'string'
               WHEN member.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
               WHEN member.type = 'DOUBLE' THEN 'decimal'
               ELSE lower(member.type)
           END AS json_type
    FROM decoded_records, json_each(message) AS member
    QUALIFY row_number() OVER (
        PARTITION BY topic, "partition", "offset", member.key ORDER BY member.id DESC
    ) = 1
)
SELECT json_key, json_type, count(*) AS records,
       min(record_time) AS first_seen, max(record_time) AS last_seen,
       (json_type = 'string'
        AND json_key IN ('title', 'time', 'time_stamp', 'username', 'change_type'))
       OR (json_type = 'integer'
           AND json_key IN ('pageId', 'oldsize', 'newsize', 'revisionId', 'old_revisionId'))
           AS declared
FROM members
GROUP BY json_key, json_type
