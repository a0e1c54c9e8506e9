-- Mean pain score of each client's first and latest month with scored notes, by plan type and instructor.
WITH months AS (
    SELECT e.patient_id, date_trunc('month', e.date) AS month, avg(e.eva) AS mean
    FROM evolutions e WHERE e.eva IS NOT NULL GROUP BY ALL
), ends AS (
    SELECT patient_id, arg_min(mean, month) AS first, arg_max(mean, month) AS latest
    FROM months GROUP BY patient_id HAVING count(*) >= 2
)
SELECT coalesce(nullif(p.tipo, ''), 'fixo') AS tipo, p.profissional_id, count(*)::BIGINT AS patients,
       count(*) FILTER (latest < first)::BIGINT AS improved,
       round(round(avg(first), 12), 6) AS mean_first, round(round(avg(latest), 12), 6) AS mean_latest,
       round(round(avg(latest - first), 12), 6) AS mean_change
FROM ends JOIN patients p ON p.id = ends.patient_id
GROUP BY ALL
