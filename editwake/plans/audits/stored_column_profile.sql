WITH cells AS (
    SELECT unnest([
        {name: 'title', value: title, measure: length(title), most: NULL},
        {name: 'username', value: username, measure: length(username), most: 25},
        {name: 'change_type', value: change_type, measure: length(change_type), most: 10},
        {name: 'pageId', value: pageId::VARCHAR, measure: pageId, most: NULL},
        {name: 'oldsize', value: oldsize::VARCHAR, measure: oldsize, most: NULL},
        {name: 'newsize', value: newsize::VARCHAR, measure: newsize, most: NULL},
        {name: 'revisionId', value: revisionId::VARCHAR, measure: revisionId, most: NULL},
        {name: 'old_revisionId', value: old_revisionId::VARCHAR, measure: old_revisionId,
         most: NULL},
        {name: 'timestamp', value: "timestamp"::VARCHAR,
         measure: floor(epoch("timestamp"))::BIGINT, most: NULL},
        {name: 'uid', value: uid, measure: length(uid), most: NULL}
    ], recursive := true)
    FROM stored_changes
)
SELECT name AS column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values, min(measure) AS low, max(measure) AS high,
       CASE WHEN most IS NOT NULL THEN count(*) FILTER (measure > most) END AS over_limit
FROM cells
GROUP BY name, most
