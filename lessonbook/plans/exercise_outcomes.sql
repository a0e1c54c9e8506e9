-- Use of every exercise, and the mean change of pain score by the client's next scored note.
WITH scored AS (
    SELECT id, lead(eva) OVER (PARTITION BY patient_id ORDER BY date, id) - eva AS change
    FROM evolutions WHERE eva IS NOT NULL AND patient_id IS NOT NULL
), apparatus AS (
    SELECT id, patient_id, unnest(map_entries(exercises)) AS entry FROM evolutions
), named AS (
    SELECT DISTINCT id, patient_id, entry.key AS apparatus, unnest(entry.value) AS exercise FROM apparatus
)
SELECT apparatus, exercise, count(*)::BIGINT AS notes, count(DISTINCT patient_id)::BIGINT AS patients,
       count(change)::BIGINT AS followed, avg(change) AS mean_change
FROM named LEFT JOIN scored USING (id)
WHERE exercise IS NOT NULL
GROUP BY apparatus, exercise
