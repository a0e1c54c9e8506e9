-- Write requests of both logs; a POST or PUT lands when its body is one JSON object.
WITH writes AS (
  SELECT 'request_log' AS source, * FROM request_log
  UNION ALL BY NAME
  SELECT 'request_log_recent' AS source, * FROM request_log_recent
), read AS (
  SELECT source, seq, method, CASE WHEN starts_with(path, '/api/') THEN regexp_extract(path, '^/api/([^/?]*)', 1) END AS area,
         method = 'DELETE' OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS readable
  FROM writes
  WHERE method IN ('POST', 'PUT', 'DELETE')
)
SELECT source, seq, area, method, CASE WHEN area IS NOT NULL AND readable THEN 'landed' ELSE 'rejected' END AS outcome
FROM read
