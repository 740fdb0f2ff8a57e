WITH days AS (
    SELECT username, day - (row_number() OVER (PARTITION BY username ORDER BY day))::INTEGER AS run
    FROM (SELECT DISTINCT username, "timestamp"::DATE AS day FROM table_edits)
), streaks AS (
    SELECT username, max(n)::INTEGER AS longest_streak
    FROM (SELECT username, run, count(*) AS n FROM days GROUP BY ALL)
    GROUP BY username
), totals AS (
    SELECT username, count(*) AS edits, count(DISTINCT pageId) AS pages,
           sum(newsize - oldsize)::BIGINT AS net_bytes
    FROM table_edits
    GROUP BY username
)
SELECT username, rank() OVER (ORDER BY edits DESC) AS rank, edits, pages, net_bytes, longest_streak,
       sum(edits) OVER (ORDER BY edits DESC) / sum(edits) OVER () AS cumulative_share
FROM totals JOIN streaks USING (username)
