-- Challenges kept by retention as of 2025-07-01T00:00:00Z.
SELECT id, challenge, patient_id, type, expires_at, created_at FROM webauthn_challenges
WHERE coalesce(expires_at, created_at + INTERVAL 5 MINUTE) IS NULL
   OR coalesce(expires_at, created_at + INTERVAL 5 MINUTE) >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
