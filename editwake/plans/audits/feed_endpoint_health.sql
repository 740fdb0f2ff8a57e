WITH polls AS (
    SELECT *, floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000)::BIGINT AS wait
    FROM feed_requests LEFT JOIN (SELECT DISTINCT * FROM feed_responses) USING (poll_id)
)
SELECT url, make_timestamp(epoch_us(sent_at))::DATE AS day, count(*) AS requests,
       count(*) - count(received_at) AS timeouts, count(received_at) - count(status) AS broken,
       count(*) FILTER (status NOT BETWEEN 200 AND 299) AS http_errors,
       avg(wait) AS mean_wait_ms, max(wait) AS max_wait_ms
FROM polls
GROUP BY ALL
