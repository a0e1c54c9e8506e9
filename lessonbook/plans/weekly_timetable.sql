-- Booked slots per instructor, weekday and time for patients enrolled on 2025-02-10.
WITH slots AS (
    SELECT p.id, p.profissional_id, p.horarios, unnest(list_distinct(p.dias)) AS weekday
    FROM patients p
    WHERE p.data_inicio <= DATE '2025-02-10' AND (p.data_fim IS NULL OR DATE '2025-02-10' <= p.data_fim)
)
SELECT profissional_id, weekday, horarios[weekday] AS time, count(*)::BIGINT AS patients
FROM slots WHERE weekday IS NOT NULL
GROUP BY 1, 2, 3
