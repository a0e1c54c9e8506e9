-- Old-store documents as patient rows with child counts.
SELECT id, nome, profissional, 'fixo' AS tipo, dias, horarios,
       valor::VARCHAR::DECIMAL(10, 2) AS valor, porcentagem::VARCHAR::DECIMAL(5, 2) AS porcentagem,
       base::VARCHAR::DECIMAL(10, 2) AS base, ganho::VARCHAR::DECIMAL(10, 2) AS ganho,
       TRY_STRPTIME(substr(data_inicio, 1, 10), '%Y-%m-%d')::DATE AS data_inicio,
       TRY_STRPTIME(substr(data_fim, 1, 10), '%Y-%m-%d')::DATE AS data_fim,
       TRY_CAST(createdAt AS TIMESTAMPTZ) AS created_at, TRY_CAST(updatedAt AS TIMESTAMPTZ) AS updated_at,
       coalesce(len(attendance), 0)::INTEGER AS attendance_count,
       coalesce(len(evolutions), 0)::INTEGER AS evolution_count
FROM legacy_documents
