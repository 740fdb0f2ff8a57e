WITH bodies AS (
    SELECT DISTINCT poll_id, status, body,
           CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object
    FROM feed_responses
), judged AS (
    SELECT *,
           list_filter(
               ['title', 'timestamp', 'user', 'type', 'pageid', 'oldlen', 'newlen', 'revid',
                'old_revid'],
               lambda k: NOT list_contains(json_keys(object, '$.query.recentchanges[0]'), k)
           ) AS absent,
           CASE
               WHEN coalesce(body, '') = '' THEN 'empty'
               WHEN object IS NULL THEN 'not_json'
               WHEN json_type(object, '$.query.recentchanges') IS DISTINCT FROM 'ARRAY'
                   THEN if(list_contains(json_keys(object), 'error'), 'api_error', 'no_list')
               WHEN json_array_length(object, '$.query.recentchanges') = 0 THEN 'no_changes'
               WHEN json_type(object, '$.query.recentchanges[0]') <> 'OBJECT' THEN 'bad_entry'
               WHEN len(absent) > 0 THEN 'missing_keys'
           END AS reason
    FROM bodies
)
SELECT poll_id, status, reason,
       CASE reason
           WHEN 'api_error' THEN object ->> '$.error.code'
           WHEN 'missing_keys' THEN array_to_string(absent, ',')
       END AS detail
FROM judged
WHERE reason IS NOT NULL
