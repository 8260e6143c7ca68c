-- Final and open dispatch case tables after one batch into empty tables.
WITH d AS (SELECT DISTINCT * FROM dispatch_cases),
fin AS (SELECT * FROM d WHERE Etapa = '4'),
op AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY IdFaseV ORDER BY Etapa DESC) AS rn
         FROM d WHERE Etapa IN ('0', '1') AND IdFaseV NOT IN (SELECT IdFaseV FROM fin)) WHERE rn = 1)
SELECT 'final' AS target, IdFaseV, Etapa, FechaViaje, OperadorProgramado, Vehiculo, KmProgramado,
       KmDefinitivo, Cumplimiento, DespachoInicial, EvalPuntualidad FROM fin
UNION ALL
SELECT 'open', IdFaseV, Etapa, FechaViaje, OperadorProgramado, Vehiculo, KmProgramado,
       KmDefinitivo, Cumplimiento, DespachoInicial, EvalPuntualidad FROM op
