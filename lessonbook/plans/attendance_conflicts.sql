-- Attendance create/update requests whose patient already has a row that day.
WITH c AS (
    SELECT seq,
           TRY_CAST(regexp_extract(path, '^/api/attendance/(\d+)/attendance', 1) AS BIGINT) AS patient_id,
           CASE WHEN method = 'PUT'
                THEN TRY_CAST(regexp_extract(path, '^/api/attendance/\d+/attendance/(\d+)$', 1) AS BIGINT) END
               AS own_id,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                     AND json_type(body::JSON, '$.date') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(body, '$.date'), '^\d{4}-\d{2}-\d{2}')
                THEN TRY_STRPTIME(substr(json_extract_string(body, '$.date'), 1, 10), '%Y-%m-%d')::DATE END AS date
    FROM request_log
    WHERE (method = 'POST' AND regexp_matches(path, '^/api/attendance/\d+/attendance/?$'))
       OR (method = 'PUT' AND regexp_matches(path, '^/api/attendance/\d+/attendance/\d+$'))
)
SELECT c.seq, c.patient_id, c.date,
       (SELECT count(*) FROM attendance a
         WHERE a.patient_id = c.patient_id AND a.date = c.date
           AND (c.own_id IS NULL OR a.id IS DISTINCT FROM c.own_id))::BIGINT AS conflict_count,
       (SELECT count(*) FROM attendance a
         WHERE a.patient_id = c.patient_id AND a.date = c.date
           AND (c.own_id IS NULL OR a.id IS DISTINCT FROM c.own_id)) > 0 AS conflict
FROM c WHERE c.date IS NOT NULL
