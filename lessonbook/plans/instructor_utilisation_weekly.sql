-- Slots and lessons per instructor and week, for the weeks that hold 1 to 28 February 2025.
WITH days AS (
    SELECT d::DATE AS date, ['dom', 'seg', 'ter', 'qua', 'qui', 'sex', 'sab'][dayofweek(d) + 1] AS wk
    FROM generate_series(date_trunc('week', DATE '2025-02-01'), date_trunc('week', DATE '2025-02-28') + INTERVAL 6 DAY,
                         INTERVAL 1 DAY) g(d)
), slots AS (
    SELECT date_trunc('week', days.date)::DATE AS week, p.profissional_id, 1 AS scheduled, 0 AS recorded,
           EXISTS (SELECT 1 FROM attendance a
                   WHERE a.patient_id = p.id AND a.date = days.date AND a.status = 'present')::INT AS used
    FROM patients p JOIN days
      ON list_contains(p.dias, days.wk) AND p.data_inicio <= days.date
     AND (p.data_fim IS NULL OR days.date <= p.data_fim)
), records AS (
    SELECT date_trunc('week', a.date)::DATE AS week, p.profissional_id, 0 AS scheduled, 1 AS recorded, 0 AS used
    FROM attendance a JOIN patients p ON p.id = a.patient_id WHERE a.date IN (SELECT date FROM days)
)
SELECT week, profissional_id, sum(scheduled)::BIGINT AS scheduled, sum(recorded)::BIGINT AS recorded,
       sum(used)::BIGINT AS used, (sum(scheduled) - sum(used))::BIGINT AS unused,
       CASE WHEN sum(scheduled) > 0 THEN sum(used)::DOUBLE / sum(scheduled)::DOUBLE END AS utilisation
FROM (SELECT * FROM slots UNION ALL SELECT * FROM records)
GROUP BY week, profissional_id
