-- Whether each patient has a lesson on Monday 2025-02-10.
SELECT id AS patient_id,
       coalesce(list_contains(dias, 'seg'), false)
       AND coalesce(data_inicio <= DATE '2025-02-10' AND (data_fim IS NULL OR DATE '2025-02-10' <= data_fim), false)
           AS has_class
FROM patients
