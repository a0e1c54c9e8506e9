-- Staff create/update requests whose email belongs to another stored user.
WITH c AS (
    SELECT seq, json_extract_string(body, '$.email') AS email,
           CASE WHEN method = 'PUT'
                THEN TRY_CAST(regexp_extract(path, '^/api/users/(?:professionals/)?(\d+)$', 1) AS BIGINT) END
               AS self_id
    FROM request_log
    WHERE ((method = 'POST' AND regexp_matches(path, '^/api/(auth/register|users|users/professionals)/?$'))
        OR (method = 'PUT' AND regexp_matches(path, '^/api/users/(professionals/)?\d+$')))
      AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND json_type(body::JSON, '$.email') = 'VARCHAR'
)
SELECT c.seq, c.email,
       (SELECT min(u.id) FROM users u
         WHERE u.email = c.email AND (c.self_id IS NULL OR u.id <> c.self_id)) AS conflicting_user_id,
       (SELECT min(u.id) FROM users u
         WHERE u.email = c.email AND (c.self_id IS NULL OR u.id <> c.self_id)) IS NOT NULL AS conflict
FROM c
