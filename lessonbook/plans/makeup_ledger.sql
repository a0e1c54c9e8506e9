-- Settled make-ups paired with the presence that repaid them.
SELECT pr.id AS presence_id, pr.patient_id AS presence_patient_id, pr.date AS presence_date,
       o.id AS origin_id, o.patient_id AS origin_patient_id, o.date AS origin_date, o.reposto AS origin_reposto,
       (pr.date - o.date)::INTEGER AS days_to_settle,
       coalesce(pr.patient_id = o.patient_id, false) AS same_patient
FROM attendance pr JOIN attendance o ON o.id = pr.makeup_origin_id
