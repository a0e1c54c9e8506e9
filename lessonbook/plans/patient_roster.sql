-- Every patient with lifetime counts, as a manager.
WITH att AS (
    SELECT patient_id, count(*) AS total_attendance,
           count(*) FILTER (WHERE status IN ('present', 'makeup')) AS aulas_realizadas
    FROM attendance WHERE patient_id IS NOT NULL GROUP BY patient_id
), evo AS (
    SELECT patient_id, count(*) AS total_evolutions
    FROM evolutions WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT p.id, p.nome,
       CASE WHEN p.tipo IS NULL OR p.tipo = '' THEN 'fixo' ELSE p.tipo END AS tipo,
       p.profissional_id, u.nome AS profissional_nome, p.data_fim, p.created_at,
       coalesce(a.total_attendance, 0)::BIGINT AS total_attendance,
       coalesce(a.aulas_realizadas, 0)::BIGINT AS aulas_realizadas,
       coalesce(e.total_evolutions, 0)::BIGINT AS total_evolutions,
       p.ganho,
       CASE WHEN p.tipo = 'convenio'
            THEN (p.ganho * coalesce(a.aulas_realizadas, 0))::DECIMAL(20, 2) END AS ganho_convenio,
       CASE WHEN p.tipo = 'convenio'
            THEN (p.ganho * coalesce(a.aulas_realizadas, 0))::DECIMAL(20, 2)
            ELSE p.ganho::DECIMAL(20, 2) END AS ganho_liquido_periodo
FROM patients p
LEFT JOIN users u ON u.id = p.profissional_id
LEFT JOIN att a ON a.patient_id = p.id
LEFT JOIN evo e ON e.patient_id = p.id
