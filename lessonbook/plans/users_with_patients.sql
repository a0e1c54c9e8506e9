-- Users assigned to at least one patient.
SELECT u.id, u.nome, count(*)::BIGINT AS patient_count
FROM users u JOIN patients p ON p.profissional_id = u.id
GROUP BY u.id, u.nome
