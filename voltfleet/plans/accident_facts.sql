-- Road-safety cases with severity points and the last stop before the report.
WITH c AS (SELECT DISTINCT * FROM safety_cases)
SELECT c.IdIsv AS case_id, c.FechaReporte AS report_ts, c.Vehiculo AS vehicle, c.Estado AS status,
       c.GravedadEvento AS severity,
       CAST(CASE c.GravedadEvento WHEN 'Simple' THEN 1 WHEN 'Con lesionados' THEN 3
                                  WHEN 'Con fallecidos' THEN 18 END AS INTEGER) AS severity_points,
       coalesce(c.GravedadEvento = 'Con fallecidos', false) AS fatal,
       CAST(CASE upper(strip_accents(regexp_replace(trim(c.Operador), '\s+', ' ', 'g')))
              WHEN 'ELECTROBUS SUR' THEN 231 WHEN 'ELECTROBUS NORTE' THEN 233 END AS INTEGER) AS company_id,
       a.stop AS last_stop, a.line, a.driver_id
FROM c ASOF LEFT JOIN @part_arrivals@ a
  ON c.Vehiculo = a.bus_code AND CAST(c.FechaReporte AS DATE) = a.day AND c.FechaReporte >= a.arrival_ts
