-- Every patient repriced by the older rule (earning = fee - base).
SELECT id,
       (valor::DOUBLE * porcentagem::DOUBLE / 100)::VARCHAR::DECIMAL(10, 2) AS base,
       (valor::DOUBLE - valor::DOUBLE * porcentagem::DOUBLE / 100)::VARCHAR::DECIMAL(10, 2) AS ganho
FROM patients
