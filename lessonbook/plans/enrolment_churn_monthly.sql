-- Enrolments started, ended and active per month, instructor and plan type, 2024-01 to 2025-12.
WITH pats AS (
    SELECT id, profissional_id, CASE WHEN tipo IS NULL OR tipo = '' THEN 'fixo' ELSE tipo END AS tipo,
           data_inicio, data_fim
    FROM patients
), months AS (
    SELECT m::DATE AS month, (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS month_end
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)
), ev AS (
    SELECT date_trunc('month', data_inicio)::DATE AS month, profissional_id, tipo,
           1 AS started, 0 AS ended, 0 AS active FROM pats
    UNION ALL
    SELECT date_trunc('month', data_fim)::DATE, profissional_id, tipo, 0, 1, 0 FROM pats WHERE data_fim IS NOT NULL
    UNION ALL
    SELECT m.month, p.profissional_id, p.tipo, 0, 0, 1
    FROM months m JOIN pats p ON p.data_inicio <= m.month_end AND (p.data_fim IS NULL OR p.data_fim >= m.month)
)
SELECT month, profissional_id, tipo, sum(started)::BIGINT AS started, sum(ended)::BIGINT AS ended,
       sum(active)::BIGINT AS active
FROM ev WHERE month BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY month, profissional_id, tipo
