-- Patient details with the instructor's name and zero counts, as a manager.
SELECT p.id, p.nome,
       CASE WHEN p.tipo IS NULL OR p.tipo = '' THEN 'fixo' ELSE p.tipo END AS tipo,
       p.profissional_id, u.nome AS profissional_nome, p.valor, p.porcentagem, p.base, p.ganho,
       p.ganho_fixo, p.data_inicio, p.data_fim,
       0::BIGINT AS aulas_realizadas, 0::BIGINT AS total_attendance, 0::BIGINT AS total_evolutions,
       CASE WHEN p.tipo = 'convenio' THEN 0::DECIMAL(20, 2) END AS ganho_convenio,
       CASE WHEN p.tipo = 'convenio' THEN 0::DECIMAL(20, 2) ELSE p.ganho::DECIMAL(20, 2) END
           AS ganho_liquido_periodo
FROM patients p LEFT JOIN users u ON u.id = p.profissional_id
