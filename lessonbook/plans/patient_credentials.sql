-- Registered devices per patient, one empty row for patients without one.
SELECT p.id AS patient_id, c.credential_id, c.device_name, c.counter, c.created_at, c.last_used_at,
       c.credential_id IS NOT NULL AS can_identify
FROM patients p LEFT JOIN biometric_credentials c ON c.patient_id = p.id
