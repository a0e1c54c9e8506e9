-- Attendance of 2025-02-10, as a manager.
SELECT id, patient_id, date, status, notes, tipo, valor, reposto, makeup_origin_id
FROM attendance WHERE date = DATE '2025-02-10' AND patient_id IN (SELECT id FROM patients)
