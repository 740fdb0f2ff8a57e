-- Every entry of every landed response, repeated responses included.
WITH lists AS (
    SELECT poll_id, received_at,
           try(json_extract(body, '$.query.recentchanges[*]')) AS entries
    FROM feed_responses
), listed AS (
    SELECT poll_id, received_at, unnest(entries) AS entry,
           (generate_subscripts(entries, 1) - 1)::INTEGER AS "position"
    FROM lists
)
SELECT *,
       coalesce(list_has_all(json_keys(entry), ['title', 'timestamp', 'user', 'type', 'pageid',
                'oldlen', 'newlen', 'revid', 'old_revid']), false) AS usable,
       entry ->> 'title' AS title,
       entry ->> 'timestamp' AS "time",
       entry ->> 'user' AS username,
       entry ->> 'type' AS change_type,
       try_cast(regexp_extract(entry -> 'pageid', '^-?\d+$') AS BIGINT) AS pageId,
       try_cast(regexp_extract(entry -> 'oldlen', '^-?\d+$') AS INTEGER) AS oldsize,
       try_cast(regexp_extract(entry -> 'newlen', '^-?\d+$') AS INTEGER) AS newsize,
       try_cast(regexp_extract(entry -> 'revid', '^-?\d+$') AS BIGINT) AS revisionId,
       try_cast(regexp_extract(entry -> 'old_revid', '^-?\d+$') AS BIGINT) AS old_revisionId,
       CASE WHEN regexp_matches("time", 'T.*[+-]')
            THEN make_timestamp(epoch_us(try_cast("time" AS TIMESTAMPTZ)))
            ELSE try_cast("time" AS TIMESTAMP) END AS "timestamp"
FROM listed
