-- Every patient repriced by the current rule.
SELECT id, tipo,
       CASE WHEN tipo = 'experimental' THEN 0 ELSE valor END::DECIMAL(10, 2) AS valor,
       CASE WHEN tipo = 'experimental' THEN 0 ELSE porcentagem END::DECIMAL(5, 2) AS porcentagem,
       CASE WHEN tipo IN ('experimental', 'convenio') THEN 0::DECIMAL(10, 2)
            ELSE (valor::DOUBLE * porcentagem::DOUBLE / 100)::VARCHAR::DECIMAL(10, 2) END AS base,
       CASE WHEN tipo = 'experimental' THEN 0::DECIMAL(10, 2)
            WHEN tipo = 'convenio' THEN coalesce(ganho_fixo, 0)::DECIMAL(10, 2)
            WHEN ganho_fixo IS NOT NULL THEN ganho_fixo::DECIMAL(10, 2)
            ELSE (valor::DOUBLE * porcentagem::DOUBLE / 100 * 0.85)::VARCHAR::DECIMAL(10, 2) END AS ganho,
       CASE WHEN tipo = 'experimental' THEN NULL ELSE ganho_fixo END::DECIMAL(10, 2) AS ganho_fixo
FROM patients
