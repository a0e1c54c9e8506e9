-- Every broken constraint of the stored tables.
SELECT DISTINCT * FROM (
    SELECT 'users' AS table_name, id AS row_id, 'duplicate_key' AS rule, 'id' AS "column" FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'patients', id, 'duplicate_key', 'id' FROM patients WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'attendance', id, 'duplicate_key', 'id' FROM attendance WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'evolutions', id, 'duplicate_key', 'id' FROM evolutions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'biometric_credentials', id, 'duplicate_key', 'id' FROM biometric_credentials WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'webauthn_challenges', id, 'duplicate_key', 'id' FROM webauthn_challenges WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'users', id, 'unique', 'email' FROM users WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
    UNION ALL SELECT 'attendance', a.id, 'unique', 'patient_id,date,tipo' FROM attendance a
        JOIN (SELECT patient_id, date, tipo FROM attendance WHERE patient_id IS NOT NULL AND date IS NOT NULL AND tipo IS NOT NULL
              GROUP BY ALL HAVING count(*) > 1) d USING (patient_id, date, tipo)
    UNION ALL SELECT 'biometric_credentials', id, 'unique', 'credential_id' FROM biometric_credentials WHERE credential_id IN (SELECT credential_id FROM biometric_credentials WHERE credential_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'webauthn_challenges', id, 'unique', 'challenge' FROM webauthn_challenges WHERE challenge IN (SELECT challenge FROM webauthn_challenges WHERE challenge IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'patients', id, 'foreign_key', 'profissional_id' FROM patients WHERE profissional_id IS NOT NULL AND profissional_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
    UNION ALL SELECT 'attendance', id, 'foreign_key', 'patient_id' FROM attendance WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
    UNION ALL SELECT 'evolutions', id, 'foreign_key', 'patient_id' FROM evolutions WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
    UNION ALL SELECT 'biometric_credentials', id, 'foreign_key', 'patient_id' FROM biometric_credentials WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
    UNION ALL SELECT 'attendance', id, 'foreign_key', 'makeup_origin_id' FROM attendance WHERE makeup_origin_id IS NOT NULL AND makeup_origin_id NOT IN (SELECT id FROM attendance WHERE id IS NOT NULL)
    UNION ALL SELECT 'users', id, 'not_null', c FROM (
        SELECT id, unnest([CASE WHEN nome IS NULL THEN 'nome' END, CASE WHEN email IS NULL THEN 'email' END,
                           CASE WHEN role IS NULL THEN 'role' END]) AS c FROM users) WHERE c IS NOT NULL
    UNION ALL SELECT 'patients', id, 'not_null', c FROM (
        SELECT id, unnest([CASE WHEN nome IS NULL THEN 'nome' END, CASE WHEN tipo IS NULL THEN 'tipo' END,
                           CASE WHEN dias IS NULL THEN 'dias' END, CASE WHEN valor IS NULL THEN 'valor' END,
                           CASE WHEN porcentagem IS NULL THEN 'porcentagem' END, CASE WHEN base IS NULL THEN 'base' END,
                           CASE WHEN ganho IS NULL THEN 'ganho' END, CASE WHEN data_inicio IS NULL THEN 'data_inicio' END]) AS c
        FROM patients) WHERE c IS NOT NULL
    UNION ALL SELECT 'attendance', id, 'not_null', c FROM (
        SELECT id, unnest([CASE WHEN date IS NULL THEN 'date' END, CASE WHEN status IS NULL THEN 'status' END,
                           CASE WHEN tipo IS NULL THEN 'tipo' END]) AS c FROM attendance) WHERE c IS NOT NULL
    UNION ALL SELECT 'evolutions', id, 'not_null', c FROM (
        SELECT id, unnest([CASE WHEN date IS NULL THEN 'date' END, CASE WHEN notes IS NULL THEN 'notes' END,
                           CASE WHEN author IS NULL THEN 'author' END]) AS c FROM evolutions) WHERE c IS NOT NULL
    UNION ALL SELECT 'biometric_credentials', id, 'not_null', c FROM (
        SELECT id, unnest([CASE WHEN patient_id IS NULL THEN 'patient_id' END,
                           CASE WHEN credential_id IS NULL THEN 'credential_id' END,
                           CASE WHEN counter IS NULL THEN 'counter' END]) AS c FROM biometric_credentials) WHERE c IS NOT NULL
    UNION ALL SELECT 'webauthn_challenges', id, 'not_null', c FROM (
        SELECT id, unnest([CASE WHEN challenge IS NULL THEN 'challenge' END, CASE WHEN type IS NULL THEN 'type' END,
                           CASE WHEN expires_at IS NULL THEN 'expires_at' END]) AS c FROM webauthn_challenges) WHERE c IS NOT NULL
    UNION ALL SELECT 'users', id, 'check', 'role' FROM users WHERE role NOT IN ('gestor', 'profissional')
    UNION ALL SELECT 'attendance', id, 'check', 'status' FROM attendance WHERE status NOT IN ('present', 'absent', 'makeup')
    UNION ALL SELECT 'attendance', id, 'check', 'tipo' FROM attendance WHERE tipo NOT IN ('regular', 'avulso')
    UNION ALL SELECT 'evolutions', id, 'check', 'eva' FROM evolutions WHERE eva < 0 OR eva > 10
    UNION ALL SELECT 'users', id, 'length', 'nome' FROM users WHERE length(nome) > 255
    UNION ALL SELECT 'users', id, 'length', 'email' FROM users WHERE length(email) > 255
    UNION ALL SELECT 'patients', id, 'length', 'nome' FROM patients WHERE length(nome) > 255
)
