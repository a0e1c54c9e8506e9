-- The newest 5 notes of every patient, as a manager.
SELECT * FROM (
    SELECT e.id, e.patient_id, e.date, e.eva, e.notes, e.author,
           row_number() OVER (PARTITION BY e.patient_id ORDER BY e.date DESC, e.id DESC)::INTEGER AS position
    FROM evolutions e WHERE e.patient_id IN (SELECT id FROM patients)
) WHERE position <= 5
