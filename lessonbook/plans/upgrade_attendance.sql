-- Attendance with old rows backfilled: type regular and not settled when missing.
SELECT id, patient_id, date, status, notes, created_at, coalesce(tipo, 'regular') AS tipo, valor,
       coalesce(reposto, false) AS reposto, makeup_origin_id
FROM attendance
