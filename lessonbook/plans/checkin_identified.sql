-- Identified check-in outcomes.
WITH a AS (
    SELECT DISTINCT ON (seq) seq, ts, type, credential_id, patient_id, verified, counter,
           coalesce(date, (ts AT TIME ZONE 'UTC')::DATE) AS day,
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
), m AS (
    SELECT a.seq, coalesce(per.ok, false) AS challenge_ok FROM a LEFT JOIN per USING (seq)
), owners AS (
    SELECT credential_id, arg_min(patient_id, id) AS owner_id
    FROM biometric_credentials WHERE credential_id IS NOT NULL GROUP BY 1
), uses AS (
    SELECT a.* FROM a JOIN m USING (seq) JOIN owners o ON o.credential_id = a.credential_id
    WHERE m.challenge_ok AND (a.type <> 'authentication' OR coalesce(o.owner_id = a.patient_id, false))
      AND coalesce(a.verified, false)
), stored AS (
    SELECT DISTINCT patient_id, date AS day FROM attendance WHERE patient_id IS NOT NULL
), base AS (
    SELECT i.seq, i.patient_id, i.day, m.challenge_ok, o.owner_id, i.verified,
           s.patient_id IS NOT NULL AS is_stored
    FROM (SELECT * FROM a WHERE type = 'authentication') i
    LEFT JOIN m USING (seq)
    LEFT JOIN owners o ON o.credential_id = i.credential_id
    LEFT JOIN stored s ON s.patient_id = i.patient_id AND s.day = i.day
), staged AS (
    SELECT *, CASE WHEN NOT coalesce(challenge_ok, false) THEN 'bad_challenge'
                   WHEN NOT coalesce(owner_id = patient_id, false) THEN 'unknown_credential'
                   WHEN NOT coalesce(verified, false) THEN 'unverified'
                   WHEN is_stored THEN 'duplicate' END AS stage
    FROM base
), firsts AS (
    SELECT patient_id, day, min(seq) AS first_seq FROM staged WHERE stage IS NULL GROUP BY 1, 2
)
SELECT s.seq, s.patient_id, s.day,
       coalesce(s.stage, CASE WHEN s.seq = f.first_seq THEN 'recorded' ELSE 'duplicate' END) AS outcome
FROM staged s LEFT JOIN firsts f ON f.patient_id = s.patient_id AND f.day = s.day
