-- Punctual share of evaluated first dispatches (1 when none were evaluated).
WITH g AS (
  SELECT CAST(date_trunc('month', FechaViaje) AS DATE) AS month, company_id,
         count(*) FILTER (WHERE DespachoInicial = 1 AND EvalPuntualidad = 'Puntual') AS punctual,
         count(*) FILTER (WHERE DespachoInicial = 1 AND EvalPuntualidad IN ('Puntual', 'Tardio', 'Adelantado')) AS evaluated
  FROM @part_current_dispatch@ d WHERE company_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN evaluated = 0 THEN 1.0 ELSE punctual / evaluated END AS index FROM g
