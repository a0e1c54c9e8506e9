-- Per-patient lifetime attendance counts and rate, as a manager.
WITH c AS (
    SELECT p.id AS patient_id,
           count(a.id) FILTER (WHERE a.status = 'present')::BIGINT AS present,
           count(a.id) FILTER (WHERE a.status = 'absent')::BIGINT AS absent,
           count(a.id) FILTER (WHERE a.status = 'makeup')::BIGINT AS makeup,
           count(a.id)::BIGINT AS total
    FROM patients p LEFT JOIN attendance a ON a.patient_id = p.id
    GROUP BY p.id, p.nome, p.data_inicio, p.created_at
)
SELECT patient_id, present, absent, makeup, total,
       CASE WHEN total = 0 THEN 0.0
            WHEN (present::DOUBLE / total::DOUBLE * 100) * 8 = floor((present::DOUBLE / total::DOUBLE * 100) * 8)
            THEN round((present::DOUBLE / total::DOUBLE * 100)::DECIMAL(38, 3), 2)::DOUBLE
            ELSE printf('%.2f', present::DOUBLE / total::DOUBLE * 100)::DOUBLE END AS attendance_rate
FROM c
