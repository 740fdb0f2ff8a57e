WITH records AS (
    SELECT *, date_trunc('hour', make_timestamp(epoch_us("timestamp"))) AS hour FROM topic_records
), commits AS (
    SELECT *, date_trunc('hour', make_timestamp(epoch_us(committed_at))) AS hour
    FROM consumer_commits
), active AS (
    SELECT topic, "partition", hour FROM records UNION SELECT topic, "partition", hour FROM commits
), reached AS (
    SELECT *
    FROM (SELECT topic, "partition",
                 unnest(generate_series(min(hour), (SELECT max(hour) FROM active), INTERVAL 1 HOUR)) AS hour
          FROM active GROUP BY topic, "partition") AS h,
         (SELECT count(*) FILTER (r.hour = h.hour) AS records,
                 min("offset") AS first_offset, max("offset") + 1 AS end_offset
          FROM records AS r
          WHERE r.topic = h.topic AND r.partition = h.partition AND r.hour <= h.hour),
         (SELECT arg_max(next_offset, epoch_id) AS next_offset
          FROM commits AS c
          WHERE c.topic = h.topic AND c.partition = h.partition AND c.hour <= h.hour)
)
SELECT topic, "partition", hour, records, end_offset, next_offset,
       greatest(end_offset - greatest(next_offset, first_offset), 0) AS lag
FROM reached
