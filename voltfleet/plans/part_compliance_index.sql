-- Mean of executed / planned dispatches and km.
WITH g AS (
  SELECT CAST(date_trunc('month', FechaViaje) AS DATE) AS month, company_id,
         count(*) FILTER (WHERE coalesce(lower(Cumplimiento) <> 'descartado', true)) AS planned,
         count(*) FILTER (WHERE lower(Cumplimiento) LIKE 'cumplido%') AS executed,
         sum(KmProgramado) FILTER (WHERE coalesce(lower(Cumplimiento) <> 'descartado', true)) AS km_planned,
         sum(KmDefinitivo) AS km_executed
  FROM @part_current_dispatch@ d WHERE company_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, executed / nullif(planned, 0) AS dispatch_ratio, km_executed / nullif(km_planned, 0) AS km_ratio FROM g)
SELECT *, (coalesce(dispatch_ratio, 0) + coalesce(km_ratio, 0))
          / nullif(CAST(dispatch_ratio IS NOT NULL AS INTEGER) + CAST(km_ratio IS NOT NULL AS INTEGER), 0) AS index
FROM r
