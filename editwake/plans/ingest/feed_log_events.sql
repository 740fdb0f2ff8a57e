WITH logs AS (
    SELECT *, try_cast(regexp_extract(entry -> 'logid', '^-?\d+$') AS BIGINT) AS logid
    FROM feed_entries
    WHERE change_type = 'log'
)
SELECT logid, entry ->> 'logtype' AS log_type, entry ->> 'logaction' AS log_action, title,
       username, pageId, entry ->> '$.logparams.target_title' AS target_title, "timestamp",
       count(DISTINCT poll_id) OVER (PARTITION BY logid) AS polls
FROM logs
WHERE logid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY logid ORDER BY received_at DESC, poll_id DESC, "position"
) = 1
