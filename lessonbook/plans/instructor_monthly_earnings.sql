-- Payroll per instructor and month, January 2024 to December 2025.
WITH months AS (
    SELECT m::DATE AS month, (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS month_end
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)
), per AS (
    SELECT m.month, p.id, p.profissional_id, p.tipo, p.ganho,
           (SELECT count(*) FROM attendance a WHERE a.patient_id = p.id AND a.date BETWEEN m.month AND m.month_end
                AND a.status IN ('present', 'makeup')) AS lessons
    FROM months m JOIN patients p
      ON p.data_inicio <= m.month_end AND (p.data_fim IS NULL OR p.data_fim >= m.month)
)
SELECT per.month, per.profissional_id, u.nome AS profissional_nome,
       count(*)::BIGINT AS patients, sum(lessons)::BIGINT AS lessons,
       sum(CASE WHEN tipo = 'convenio' THEN ganho * lessons ELSE ganho END)::DECIMAL(20, 2) AS ganho_periodo
FROM per LEFT JOIN users u ON u.id = per.profissional_id
GROUP BY per.month, per.profissional_id, u.nome
