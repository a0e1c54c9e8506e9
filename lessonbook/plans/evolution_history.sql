-- Each patient's progress notes, newest first, exercises as JSON with sorted keys, as a manager.
SELECT e.id, e.patient_id, e.date, e.eva,
       CASE WHEN e.exercises IS NULL THEN NULL
            ELSE to_json(map_from_entries(list_sort(map_entries(e.exercises))))::VARCHAR END AS exercises,
       e.notes, e.author,
       row_number() OVER (PARTITION BY e.patient_id ORDER BY e.date DESC, e.id DESC)::INTEGER AS position
FROM evolutions e WHERE e.patient_id IN (SELECT id FROM patients)
