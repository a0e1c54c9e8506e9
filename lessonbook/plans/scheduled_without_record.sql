-- Scheduled lesson days of February 2025 with no attendance row, as a manager.
WITH days AS (
    SELECT d::DATE AS date,
           ['dom', 'seg', 'ter', 'qua', 'qui', 'sex', 'sab'][dayofweek(d) + 1] AS wk
    FROM generate_series(DATE '2025-02-01', DATE '2025-02-28', INTERVAL 1 DAY) g(d)
)
SELECT p.id AS patient_id, days.date, p.profissional_id
FROM patients p JOIN days
  ON list_contains(p.dias, days.wk) AND p.data_inicio <= days.date
 AND (p.data_fim IS NULL OR days.date <= p.data_fim)
WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.patient_id = p.id AND a.date = days.date)
