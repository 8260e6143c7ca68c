-- Executed km per month and company.
SELECT * FROM (SELECT CAST(date_trunc('month', FechaViaje) AS DATE) AS month, company_id, sum(KmDefinitivo) AS km
               FROM @part_current_dispatch@ d WHERE company_id IS NOT NULL GROUP BY 1, 2)
WHERE km IS NOT NULL
