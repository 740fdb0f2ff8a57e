WITH commits AS (
    SELECT *, lag(next_offset) OVER (PARTITION BY topic, "partition" ORDER BY epoch_id) AS earlier
    FROM (SELECT DISTINCT * FROM consumer_commits)
), positions AS (
    SELECT topic, "partition", arg_max(next_offset, epoch_id) AS next_offset,
           count(*) FILTER (next_offset < earlier) AS rewinds
    FROM commits
    GROUP BY ALL
), records AS (
    SELECT *, coalesce("offset" >= next_offset, true) AS waiting,
           "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1
               AS gap
    FROM topic_records LEFT JOIN positions USING (topic, "partition")
)
SELECT topic, "partition", count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       coalesce(max(gap), 0) AS largest_gap, max(next_offset) AS next_offset,
       count(*) FILTER (waiting) AS backlog,
       make_timestamp(epoch_us(min("timestamp") FILTER (waiting))) AS oldest_waiting,
       coalesce(max(rewinds), 0) AS rewinds
FROM records
GROUP BY topic, "partition"
