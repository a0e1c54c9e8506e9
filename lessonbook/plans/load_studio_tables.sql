-- Rows read and written per stored table.
SELECT 'users' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written FROM users
UNION ALL SELECT 'patients', count(*), count(*) FROM patients
UNION ALL SELECT 'attendance', count(*), count(*) FROM attendance
UNION ALL SELECT 'evolutions', count(*), count(*) FROM evolutions
UNION ALL SELECT 'biometric_credentials', count(*), count(*) FROM biometric_credentials
UNION ALL SELECT 'webauthn_challenges', count(*), count(*) FROM webauthn_challenges
