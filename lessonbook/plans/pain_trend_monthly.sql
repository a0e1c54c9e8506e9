-- Mean pain score per patient and month, as a manager.
WITH m AS (
    SELECT e.patient_id, date_trunc('month', e.date)::DATE AS month,
           count(*)::BIGINT AS notes, count(e.eva)::BIGINT AS scored, avg(e.eva::DOUBLE) AS x
    FROM evolutions e WHERE e.patient_id IN (SELECT id FROM patients)
    GROUP BY 1, 2
)
SELECT patient_id, month, notes, scored,
       CASE WHEN x IS NULL THEN NULL
            WHEN x * 8 = floor(x * 8) THEN round(x::DECIMAL(38, 3), 2)::DOUBLE
            ELSE printf('%.2f', x)::DOUBLE END AS average_eva
FROM m
