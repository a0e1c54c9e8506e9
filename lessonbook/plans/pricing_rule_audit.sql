-- Patients whose stored base or earning departs from the current pricing rule.
WITH raw AS (
    SELECT *, valor::DOUBLE * porcentagem::DOUBLE / 100 AS commission FROM patients
), priced AS (
    SELECT *,
           CASE WHEN tipo IN ('experimental', 'convenio') THEN 0::DECIMAL(10, 2)
                ELSE commission::VARCHAR::DECIMAL(10, 2) END AS current_base,
           CASE WHEN tipo = 'experimental' THEN 0::DECIMAL(10, 2)
                WHEN tipo = 'convenio' THEN coalesce(ganho_fixo, 0)::DECIMAL(10, 2)
                WHEN ganho_fixo IS NOT NULL THEN ganho_fixo::DECIMAL(10, 2)
                ELSE (commission * 0.85)::VARCHAR::DECIMAL(10, 2) END AS current_ganho,
           commission::VARCHAR::DECIMAL(10, 2) AS older_base,
           (valor::DOUBLE - commission)::VARCHAR::DECIMAL(10, 2) AS older_ganho
    FROM raw
)
SELECT id, tipo, CASE WHEN base = older_base AND ganho = older_ganho THEN 'legacy' ELSE 'other' END AS rule,
       base, ganho, current_base, current_ganho, (ganho - current_ganho)::DECIMAL(11, 2) AS difference
FROM priced
WHERE base <> current_base OR ganho <> current_ganho
