-- Clean lessons with instructor, plan, schedule and settlement.
WITH good AS (
    SELECT a.* REPLACE (coalesce(a.tipo, 'regular') AS tipo) FROM attendance a
    WHERE a.patient_id IN (SELECT id FROM patients) AND a.status IN ('present', 'absent', 'makeup')
      AND coalesce(a.tipo, 'regular') IN ('regular', 'avulso')
), kept AS (
    SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY patient_id, date, tipo ORDER BY id) = 1
)
SELECT k.id AS lesson_id, k.patient_id, u.id AS profissional_id, k.date, k.status, k.tipo, k.valor,
       coalesce(nullif(p.tipo, ''), 'fixo') AS plano,
       coalesce(list_contains(p.dias, ['dom', 'seg', 'ter', 'qua', 'qui', 'sex', 'sab'][dayofweek(k.date) + 1]), false)
           AND p.data_inicio <= k.date AND (p.data_fim IS NULL OR k.date <= p.data_fim) AS scheduled,
       s.settled_on,
       CASE WHEN p.tipo = 'convenio' AND k.status IN ('present', 'makeup') THEN p.ganho END AS ganho_aula
FROM kept k JOIN patients p ON p.id = k.patient_id
LEFT JOIN users u ON u.id = p.profissional_id
LEFT JOIN (SELECT makeup_origin_id, min(date) AS settled_on FROM attendance GROUP BY ALL) s ON s.makeup_origin_id = k.id
