-- The period dashboard for every month from January 2024 to December 2025, as a manager.
WITH months AS (
    SELECT m::DATE AS month, (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS month_end
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)
), per AS (
    SELECT m.month, p.id, p.tipo, p.ganho,
           (SELECT count(*) FROM attendance a WHERE a.patient_id = p.id AND a.date BETWEEN m.month AND m.month_end
                AND a.status IN ('present', 'makeup')) AS lessons,
           (SELECT count(*) FROM attendance a WHERE a.patient_id = p.id AND a.date BETWEEN m.month AND m.month_end
                AND a.status = 'present') AS present,
           (SELECT count(*) FROM attendance a WHERE a.patient_id = p.id AND a.date BETWEEN m.month AND m.month_end
                AND a.status = 'absent') AS absent
    FROM months m JOIN patients p
      ON p.data_inicio <= m.month_end AND (p.data_fim IS NULL OR p.data_fim >= m.month)
), tot AS (
    SELECT month,
           count(*) FILTER (WHERE tipo IS DISTINCT FROM 'experimental')::BIGINT AS total_alunos,
           sum(CASE WHEN tipo = 'experimental' THEN 0
                    WHEN tipo = 'convenio' THEN ganho * lessons ELSE ganho END)::DECIMAL(20, 2) AS ganho_total,
           sum(present)::BIGINT AS presencas, sum(absent)::BIGINT AS faltas
    FROM per GROUP BY month
), full_tot AS (
    SELECT m.month, coalesce(t.total_alunos, 0)::BIGINT AS total_alunos,
           coalesce(t.ganho_total, 0)::DECIMAL(20, 2) AS ganho_total,
           coalesce(t.presencas, 0)::BIGINT AS presencas, coalesce(t.faltas, 0)::BIGINT AS faltas
    FROM months m LEFT JOIN tot t ON t.month = m.month
)
SELECT month, total_alunos, ganho_total, presencas, faltas,
       CASE WHEN presencas + faltas = 0 THEN 0.0
            WHEN (presencas::DOUBLE / (presencas + faltas)::DOUBLE * 100) * 8
                 = floor((presencas::DOUBLE / (presencas + faltas)::DOUBLE * 100) * 8)
            THEN round((presencas::DOUBLE / (presencas + faltas)::DOUBLE * 100)::DECIMAL(38, 3), 2)::DOUBLE
            ELSE printf('%.2f', presencas::DOUBLE / (presencas + faltas)::DOUBLE * 100)::DOUBLE END AS taxa_presenca
FROM full_tot
