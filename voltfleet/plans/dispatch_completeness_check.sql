-- Null counts of the required dispatch columns.
WITH c AS (SELECT count(*) AS n, count(*) - count(IdFaseV) AS a, count(*) - count(FechaViaje) AS b,
                  count(*) - count(OperadorProgramado) AS o, count(*) - count(KmProgramado) AS k,
                  count(*) - count(Cumplimiento) AS u FROM dispatch_cases)
SELECT 'IdFaseV' AS column_name, n AS rows, a AS nulls, n > 0 AND a = 0 AS passed FROM c
UNION ALL SELECT 'FechaViaje', n, b, n > 0 AND b = 0 FROM c
UNION ALL SELECT 'OperadorProgramado', n, o, n > 0 AND o = 0 FROM c
UNION ALL SELECT 'KmProgramado', n, k, n > 0 AND k = 0 FROM c
UNION ALL SELECT 'Cumplimiento', n, u, n > 0 AND u = 0 FROM c
