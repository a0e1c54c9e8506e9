-- The statement of February 2025: one row per instructor with active clients or lesson records.
WITH per_client AS (
    SELECT p.id, p.profissional_id,
           p.data_inicio <= DATE '2025-02-28' AND (p.data_fim IS NULL OR p.data_fim >= DATE '2025-02-01') AS active,
           p.tipo, p.ganho, p.dias, p.data_inicio, p.data_fim,
           count(a.id) AS records,
           count(a.id) FILTER (a.status IN ('present', 'makeup')) AS lessons,
           count(a.id) FILTER (a.tipo = 'avulso') AS drop_ins,
           coalesce(sum(a.valor) FILTER (a.tipo = 'avulso'), 0) AS income,
           count(a.id) FILTER (a.tipo = 'avulso' AND a.valor IS NULL) AS unpriced,
           count(a.id) FILTER (a.status = 'makeup' AND a.reposto = false AND coalesce(a.tipo, 'regular') = 'regular') AS owed
    FROM patients p LEFT JOIN attendance a
      ON a.patient_id = p.id AND a.date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
    GROUP BY ALL
), open_days AS (
    SELECT c.id, count(*) AS unrecorded
    FROM per_client c JOIN generate_series(DATE '2025-02-01', DATE '2025-02-28', INTERVAL 1 DAY) g(d)
      ON list_contains(c.dias, ['dom', 'seg', 'ter', 'qua', 'qui', 'sex', 'sab'][dayofweek(d) + 1])
     AND c.data_inicio <= d AND (c.data_fim IS NULL OR d <= c.data_fim)
    WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.patient_id = c.id AND a.date = d::DATE)
    GROUP BY c.id
)
SELECT c.profissional_id, u.nome AS profissional_nome,
       count(*) FILTER (c.active)::BIGINT AS patients,
       coalesce(sum(c.lessons) FILTER (c.active), 0)::BIGINT AS lessons,
       coalesce(sum(CASE WHEN c.tipo = 'convenio' THEN c.ganho * c.lessons ELSE c.ganho END) FILTER (c.active), 0)
           ::DECIMAL(20, 2) AS ganho_periodo,
       sum(c.drop_ins)::BIGINT AS drop_ins, sum(c.income)::DECIMAL(20, 2) AS drop_in_income,
       sum(c.unpriced)::BIGINT AS unpriced, sum(c.owed)::BIGINT AS makeups_owed,
       coalesce(sum(o.unrecorded), 0)::BIGINT AS unrecorded
FROM per_client c LEFT JOIN open_days o ON o.id = c.id LEFT JOIN users u ON u.id = c.profissional_id
WHERE c.active OR c.records > 0
GROUP BY c.profissional_id, u.nome
