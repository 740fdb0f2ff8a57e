SELECT topic, "partition", "offset",
       CASE
           WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
           WHEN message IS NULL
                OR (pageId IS NULL AND (message ->> 'pageId') IS NOT NULL)
                OR (oldsize IS NULL AND (message ->> 'oldsize') IS NOT NULL)
                OR (newsize IS NULL AND (message ->> 'newsize') IS NOT NULL)
                OR (revisionId IS NULL AND (message ->> 'revisionId') IS NOT NULL)
                OR (old_revisionId IS NULL AND (message ->> 'old_revisionId') IS NOT NULL)
               THEN 'corrupt'
           WHEN title IS NULL OR username IS NULL OR change_type IS NULL OR pageId IS NULL
                OR oldsize IS NULL OR newsize IS NULL OR revisionId IS NULL
                OR old_revisionId IS NULL OR time_text IS NULL
               THEN 'missing_field'
           WHEN "timestamp" IS NULL THEN 'bad_timestamp'
           WHEN length(username) > 25 OR length(change_type) > 10 THEN 'too_long'
           ELSE 'accepted'
       END AS verdict
FROM decoded_records
