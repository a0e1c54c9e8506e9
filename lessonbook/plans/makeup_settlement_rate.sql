-- Make-ups owed per instructor and month, and the share settled within 30 days, 2024-01 to 2025-12.
WITH o AS (
    SELECT * FROM attendance WHERE status = 'makeup' AND date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
), fast AS (
    SELECT DISTINCT o.id FROM o JOIN attendance pr ON pr.makeup_origin_id = o.id
    WHERE (pr.date - o.date) BETWEEN 0 AND 30
), per AS (
    SELECT date_trunc('month', o.date)::DATE AS month, p.profissional_id,
           count(*)::BIGINT AS makeups,
           count(*) FILTER (WHERE coalesce(o.reposto, false))::BIGINT AS settled,
           count(*) FILTER (WHERE f.id IS NOT NULL)::BIGINT AS settled_within_30_days
    FROM o LEFT JOIN fast f ON f.id = o.id LEFT JOIN patients p ON p.id = o.patient_id
    GROUP BY 1, 2
)
SELECT month, profissional_id, makeups, settled, settled_within_30_days,
       CASE WHEN makeups = 0 THEN 0.0
            WHEN (settled_within_30_days::DOUBLE / makeups::DOUBLE * 100) * 8
                 = floor((settled_within_30_days::DOUBLE / makeups::DOUBLE * 100) * 8)
            THEN round((settled_within_30_days::DOUBLE / makeups::DOUBLE * 100)::DECIMAL(38, 3), 2)::DOUBLE
            ELSE printf('%.2f', settled_within_30_days::DOUBLE / makeups::DOUBLE * 100)::DOUBLE END AS settled_rate
FROM per
