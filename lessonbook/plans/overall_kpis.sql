-- Lifetime dashboard row, as a manager.
WITH per AS (
    SELECT p.id, p.tipo, p.ganho,
           count(a.id) FILTER (WHERE a.status IN ('present', 'makeup')) AS lessons,
           count(a.id) FILTER (WHERE a.status = 'present') AS present,
           count(a.id) FILTER (WHERE a.status = 'absent') AS absent
    FROM patients p LEFT JOIN attendance a ON a.patient_id = p.id
    GROUP BY p.id, p.tipo, p.ganho, p.nome, p.data_inicio, p.valor, p.created_at
), tot AS (
    SELECT count(*) FILTER (WHERE tipo IS DISTINCT FROM 'experimental')::BIGINT AS total_alunos,
           coalesce(sum(CASE WHEN tipo = 'convenio' THEN ganho * lessons ELSE ganho END), 0)::DECIMAL(20, 2)
               AS ganho_total,
           coalesce(sum(present), 0)::BIGINT AS presencas,
           coalesce(sum(absent), 0)::BIGINT AS faltas
    FROM per
)
SELECT total_alunos, ganho_total, presencas, faltas,
       CASE WHEN presencas + faltas = 0 THEN 0.0
            ELSE (WITH r AS (SELECT presencas::DOUBLE / (presencas + faltas)::DOUBLE * 100 AS x)
                  SELECT CASE WHEN x * 8 = floor(x * 8) THEN round(x::DECIMAL(38, 3), 2)::DOUBLE
                              ELSE printf('%.2f', x)::DOUBLE END FROM r) END AS taxa_presenca
FROM tot
