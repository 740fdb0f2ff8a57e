SELECT *, 'stored' AS origin FROM stored_changes
UNION ALL
SELECT lacking.*,
       first(md5(concat_ws(':', topic, "partition", "offset"))
             ORDER BY topic, "partition", "offset")::UUID::VARCHAR,
       'topic'
FROM (FROM topic_changes EXCEPT FROM table_changes) AS lacking
NATURAL JOIN decoded_records
GROUP BY ALL
