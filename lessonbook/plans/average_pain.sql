-- Mean pain score per patient, as a manager.
WITH m AS (
    SELECT p.id AS patient_id, avg(e.eva::DOUBLE) AS x
    FROM patients p LEFT JOIN evolutions e ON e.patient_id = p.id
    GROUP BY p.id, p.nome, p.data_inicio, p.created_at
)
SELECT patient_id,
       CASE WHEN x IS NULL THEN NULL
            WHEN x * 8 = floor(x * 8) THEN round(x::DECIMAL(38, 3), 2)::DOUBLE
            ELSE printf('%.2f', x)::DOUBLE END AS average_eva
FROM m
