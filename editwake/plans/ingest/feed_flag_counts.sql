WITH flagged AS (
    SELECT *, json_keys(entry) AS flags,
           try_cast(regexp_extract(entry -> 'rcid', '^-?\d+$') AS BIGINT) AS rcid
    FROM feed_entries
)
SELECT "timestamp"::DATE AS day, change_type, count(DISTINCT rcid) AS changes,
       count(DISTINCT rcid) FILTER (list_contains(flags, 'bot')) AS bot_changes,
       count(DISTINCT rcid) FILTER (list_contains(flags, 'anon')) AS anon_changes,
       count(DISTINCT rcid) FILTER (list_contains(flags, 'minor')) AS minor_changes,
       count(DISTINCT rcid) FILTER (list_contains(flags, 'userhidden')) AS hidden_changes
FROM flagged
WHERE rcid IS NOT NULL AND change_type IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
