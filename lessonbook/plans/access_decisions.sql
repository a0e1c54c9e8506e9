-- allowed / forbidden / not_found for every logged request.
WITH r AS (
    SELECT seq, user_id, method, path,
           regexp_matches(path, '^/api/attendance/(\d+)/attendance(?:/(\d+))?(?:[/?].*)?$') AS is_att,
           regexp_matches(path, '^/api/evolution/(\d+)/evolutions(?:/(\d+))?(?:[/?].*)?$') AS is_evo,
           regexp_matches(path, '^/api/patients/(\d+)(?:[/?].*)?$') AS is_pat,
           NULLIF(regexp_extract(path, '^/api/attendance/(\d+)/attendance(?:/(\d+))?(?:[/?].*)?$', 2), '') AS att_rid,
           NULLIF(regexp_extract(path, '^/api/evolution/(\d+)/evolutions(?:/(\d+))?(?:[/?].*)?$', 2), '') AS evo_rid,
           coalesce(
               NULLIF(regexp_extract(path, '^/api/attendance/(\d+)/attendance(?:/(\d+))?(?:[/?].*)?$', 1), ''),
               NULLIF(regexp_extract(path, '^/api/evolution/(\d+)/evolutions(?:/(\d+))?(?:[/?].*)?$', 1), ''),
               NULLIF(regexp_extract(path, '^/api/patients/(\d+)(?:[/?].*)?$', 1), '')) AS path_pid
    FROM request_log
), s AS (
    SELECT r.*, u.role AS caller_role, u.id IS NOT NULL AS caller_known,
           (r.att_rid IS NOT NULL OR r.evo_rid IS NOT NULL) AS has_record,
           (a.id IS NOT NULL OR e.id IS NOT NULL) AS record_found,
           CASE WHEN r.att_rid IS NOT NULL THEN a.patient_id
                WHEN r.evo_rid IS NOT NULL THEN e.patient_id
                ELSE TRY_CAST(r.path_pid AS BIGINT) END AS subject
    FROM r
    LEFT JOIN users u ON u.id = r.user_id
    LEFT JOIN attendance a ON a.id = TRY_CAST(r.att_rid AS BIGINT)
    LEFT JOIN evolutions e ON e.id = TRY_CAST(r.evo_rid AS BIGINT)
)
SELECT s.seq,
       CASE WHEN starts_with(s.path, '/api/biometric/') THEN 'allowed'
            WHEN s.user_id IS NULL OR NOT s.caller_known THEN 'forbidden'
            WHEN ((s.method = 'POST' AND regexp_matches(s.path, '^/api/auth/register/?$'))
                  OR (s.method = 'POST' AND regexp_matches(s.path, '^/api/users/professionals/?$'))
                  OR (s.method = 'DELETE' AND regexp_matches(s.path, '^/api/users/professionals/\d+$')))
                 AND s.caller_role IS DISTINCT FROM 'gestor' THEN 'forbidden'
            WHEN (s.is_att OR s.is_evo OR s.is_pat)
                 AND ((s.has_record AND NOT s.record_found) OR p.id IS NULL) THEN 'not_found'
            WHEN (s.is_att OR s.is_evo OR s.is_pat) AND s.caller_role IS DISTINCT FROM 'gestor'
                 AND p.profissional_id IS DISTINCT FROM s.user_id THEN 'forbidden'
            ELSE 'allowed' END AS decision
FROM s LEFT JOIN patients p ON p.id = s.subject
