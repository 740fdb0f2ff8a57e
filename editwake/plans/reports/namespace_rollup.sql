WITH classified AS (
    SELECT username, newsize - oldsize AS delta, coalesce(ns, 0) AS ns,
           if(regexp_full_match(username, '(\d{1,3}\.){3}\d{1,3}')
              OR regexp_full_match(username, '([0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}'),
              'anonymous', 'registered') AS editor_kind
    FROM table_changes
    LEFT JOIN wiki_namespaces ON contains(title, ':') AND prefix = split_part(title, ':', 1)
)
SELECT ns, editor_kind, count(*) AS changes, count(DISTINCT username) AS editors,
       sum(delta)::BIGINT AS net_bytes
FROM classified
GROUP BY CUBE (ns, editor_kind)
HAVING count(*) > 0
