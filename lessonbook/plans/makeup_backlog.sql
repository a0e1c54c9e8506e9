-- Make-ups owed per patient as of 2025-12-31, as a manager.
SELECT a.patient_id, p.profissional_id, count(*)::BIGINT AS pending, min(a.date) AS oldest,
       (DATE '2025-12-31' - min(a.date))::INTEGER AS oldest_age_days
FROM attendance a JOIN patients p ON p.id = a.patient_id
WHERE a.status = 'makeup' AND a.reposto = false AND (a.tipo IS NULL OR a.tipo = 'regular')
  AND a.date <= DATE '2025-12-31'
GROUP BY a.patient_id, p.profissional_id
