-- Drop-ins from January to March 2025, as a manager.
SELECT a.id, a.patient_id, a.date, a.status, a.valor, a.notes, p.nome AS patient_nome, p.profissional_id,
       CASE WHEN p.horarios IS NULL THEN NULL
            ELSE to_json(map_from_entries(list_sort(map_entries(p.horarios))))::VARCHAR END AS horarios
FROM attendance a JOIN patients p ON p.id = a.patient_id
WHERE a.tipo = 'avulso' AND a.date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
