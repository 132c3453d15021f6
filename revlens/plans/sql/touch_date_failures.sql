SELECT t.TouchpointDate, count(*) AS Rows
FROM marketing_touches t
WHERE t.TouchpointDate IS NOT NULL
  AND (NOT regexp_full_match(t.TouchpointDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       OR try_strptime(t.TouchpointDate, '%Y-%m-%d %H:%M:%S') IS NULL)
GROUP BY t.TouchpointDate
