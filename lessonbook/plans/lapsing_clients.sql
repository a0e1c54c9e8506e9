-- Clients enrolled on 31 December 2025 with their last presence and what they missed since, as a manager.
SELECT p.id AS patient_id, p.profissional_id, l.last_present,
       (DATE '2025-12-31' - l.last_present)::INT AS days_since,
       (SELECT count(*) FROM attendance a
        WHERE a.patient_id = p.id AND a.date <= DATE '2025-12-31' AND a.status IN ('absent', 'makeup')
          AND (l.last_present IS NULL OR a.date > l.last_present))::BIGINT AS missed_since
FROM patients p
LEFT JOIN (SELECT patient_id, max(date) AS last_present FROM attendance
           WHERE status = 'present' AND date <= DATE '2025-12-31' GROUP BY patient_id) l ON l.patient_id = p.id
WHERE p.data_inicio <= DATE '2025-12-31' AND (p.data_fim IS NULL OR p.data_fim >= DATE '2025-12-31')
