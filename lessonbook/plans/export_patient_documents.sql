-- One nested document per patient, children newest first, as a manager.
WITH att AS (
    SELECT patient_id,
           list({'id': id, 'date': date, 'status': status, 'notes': notes, 'tipo': tipo, 'valor': valor,
                 'reposto': reposto, 'makeup_origin_id': makeup_origin_id} ORDER BY date DESC, id DESC) AS items
    FROM attendance WHERE patient_id IS NOT NULL GROUP BY patient_id
), evo AS (
    SELECT patient_id,
           list({'id': id, 'date': date, 'eva': eva,
                 'exercises': CASE WHEN exercises IS NULL THEN NULL
                                   ELSE to_json(map_from_entries(list_sort(map_entries(exercises))))::VARCHAR END,
                 'notes': notes, 'author': author} ORDER BY date DESC, id DESC) AS items
    FROM evolutions WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT p.id, p.nome, CASE WHEN p.tipo IS NULL OR p.tipo = '' THEN 'fixo' ELSE p.tipo END AS tipo,
       p.profissional_id, u.nome AS profissional_nome, p.valor, p.ganho,
       coalesce(a.items, []) AS attendance, coalesce(e.items, []) AS evolutions
FROM patients p
LEFT JOIN users u ON u.id = p.profissional_id
LEFT JOIN att a ON a.patient_id = p.id
LEFT JOIN evo e ON e.patient_id = p.id
