-- Challenge consumed by each check-in attempt (first eligible seq wins).
WITH a AS (
    SELECT DISTINCT ON (seq) seq, ts, type, patient_id,
           coalesce(CASE WHEN json_valid(j) AND json_type(j::JSON) = 'OBJECT' AND json_type(j::JSON, '$.challenge') = 'VARCHAR'
                         THEN json_extract_string(j, '$.challenge') END, '') AS token
    FROM (SELECT *, TRY(decode(from_base64(
                 rpad(translate(trim(client_data), '-_', '+/'),
                      (((length(translate(trim(client_data), '-_', '+/')) + 3) // 4) * 4)::INTEGER, '=')))) AS j
          FROM checkin_attempts)
    ORDER BY seq
), e AS (
    SELECT a.seq, c.id AS challenge_id, c.patient_id AS cpid, a.type, a.patient_id
    FROM a JOIN webauthn_challenges c ON c.challenge = a.token AND c.type = a.type AND a.ts <= c.expires_at
    WHERE a.token <> ''
), w AS (
    SELECT e.* FROM e JOIN (SELECT challenge_id, min(seq) AS seq FROM e GROUP BY 1) f USING (challenge_id, seq)
), per AS (
    SELECT seq, arg_min(challenge_id, challenge_id) AS challenge_id,
           arg_min(type = 'checkin' OR coalesce(cpid = patient_id, false), challenge_id) AS ok
    FROM w GROUP BY seq
)
SELECT a.seq, a.token, per.challenge_id, coalesce(per.ok, false) AS challenge_ok
FROM a LEFT JOIN per USING (seq)
