SELECT DISTINCT *
FROM (SELECT title, username, change_type, pageId, oldsize, newsize, revisionId, old_revisionId,
             "timestamp"
      FROM decoded_records
      WHERE record_time <= "timestamp" + INTERVAL 24 HOUR)
WHERE COLUMNS(*) IS NOT NULL
