WITH written AS (
    SELECT * REPLACE (
               coalesce(message ->> 'pageId', message ->> 'pageid') AS pageId,
               message ->> 'oldsize' AS oldsize,
               message ->> 'newsize' AS newsize,
               coalesce(message ->> 'revisionId', message ->> 'revisionid') AS revisionId,
               coalesce(message ->> 'old_revisionId', message ->> 'old_revisionid')
                   AS old_revisionId),
           concat_ws(',', if(pageId IS NULL, 'pageId', NULL),
                     if(oldsize IS NULL, 'oldsize', NULL),
                     if(newsize IS NULL, 'newsize', NULL),
                     if(revisionId IS NULL, 'revisionId', NULL),
                     if(old_revisionId IS NULL, 'old_revisionId', NULL)) AS repaired,
           '^(-?\d+)(\.0+)?$' AS whole
    FROM decoded_records
), recovered AS (
    SELECT topic, "partition", "offset", title, username, change_type,
           try_cast(regexp_extract(pageId, whole, 1) AS BIGINT) AS pageId,
           try_cast(regexp_extract(oldsize, whole, 1) AS INTEGER) AS oldsize,
           try_cast(regexp_extract(newsize, whole, 1) AS INTEGER) AS newsize,
           try_cast(regexp_extract(revisionId, whole, 1) AS BIGINT) AS revisionId,
           try_cast(regexp_extract(old_revisionId, whole, 1) AS BIGINT) AS old_revisionId,
           "timestamp", repaired
    FROM written
    WHERE repaired <> ''
)
SELECT * FROM recovered WHERE COLUMNS(*) IS NOT NULL
