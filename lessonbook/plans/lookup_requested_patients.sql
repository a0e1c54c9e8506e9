-- Single-patient reads resolved to the stored patient.
SELECT r.seq, TRY_CAST(regexp_extract(r.path, '^/api/patients/(\d+)$', 1) AS BIGINT) AS patient_id,
       p.id IS NOT NULL AS found, p.nome, p.tipo, p.profissional_id
FROM request_log r
LEFT JOIN patients p ON p.id = TRY_CAST(regexp_extract(r.path, '^/api/patients/(\d+)$', 1) AS BIGINT)
WHERE r.method = 'GET' AND regexp_matches(r.path, '^/api/patients/(\d+)$')
