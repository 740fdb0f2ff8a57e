WITH heads AS (
    SELECT DISTINCT poll_id, try_cast(regexp_extract(entry -> 'rcid', '^-?\d+$') AS BIGINT) AS rcid
    FROM feed_entries
    WHERE "position" = 0 AND usable
)
SELECT run_id, make_timestamp(epoch_us(min(sent_at))) AS started_at, count(*) AS polls,
       count(*) FILTER (sent.poll_id IN (SELECT poll_id FROM feed_responses)) AS answered,
       count(heads.poll_id) AS usable, count(DISTINCT rcid) AS changes,
       usable - changes AS repeats, max(rcid) - min(rcid) + 1 - changes AS missed
FROM feed_requests AS sent LEFT JOIN heads ON heads.poll_id = sent.poll_id
GROUP BY run_id
