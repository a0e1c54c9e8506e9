-- Each patient's attendance, newest first, as a manager.
SELECT a.id, a.patient_id, a.date, a.status, a.notes, a.tipo, a.valor, a.reposto, a.makeup_origin_id,
       a.created_at,
       row_number() OVER (PARTITION BY a.patient_id ORDER BY a.date DESC, a.id DESC)::INTEGER AS position
FROM attendance a WHERE a.patient_id IN (SELECT id FROM patients)
