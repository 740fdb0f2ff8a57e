WITH listed AS (
    SELECT try_cast(regexp_extract(entry -> 'rcid', '^-?\d+$') AS BIGINT) AS rcid,
           min("timestamp") AS made_at
    FROM feed_entries
    WHERE rcid IS NOT NULL
    GROUP BY rcid
)
SELECT lag(rcid) OVER (ORDER BY rcid) + 1 AS first_rcid, rcid - 1 AS last_rcid,
       last_rcid - first_rcid + 1 AS missed,
       lag(made_at IGNORE NULLS) OVER (ORDER BY rcid) AS missed_from,
       coalesce(made_at, lead(made_at IGNORE NULLS) OVER (ORDER BY rcid)) AS missed_until
FROM listed
QUALIFY missed > 0
