-- Trips, kilometres and upheld incidents per driver and month.
WITH t AS (SELECT DISTINCT ON (IdViaje) * FROM trips),
i AS (SELECT DISTINCT ON (n.IdNovedad) n.* FROM (SELECT driver_incidents AS n FROM feed_records WHERE driver_incidents IS NOT NULL)),
c AS (SELECT * FROM i WHERE Procede = 'SI' AND TipoNovedad IN ('Ausentismo', 'Daño a Flota', 'Infracciones', 'Accidentalidad')),
k AS (SELECT Conductor, date_trunc('month', Fecha) AS m FROM t UNION SELECT Conductor, date_trunc('month', Fecha) FROM c),
a AS (SELECT Conductor, date_trunc('month', Fecha) AS m, count(*) FILTER (DuracionReal > 0) AS trips,
             sum(DuracionReal) FILTER (DuracionReal > 0) / 3600 AS hours,
             sum(Km) FILTER (EstadoOperacion IS DISTINCT FROM 'Adicional') / 100 AS km_planned,
             sum(TRY_CAST(regexp_extract(DistanciaComputable, '[0-9.]+') AS DOUBLE)) / 1000 AS km_run
      FROM t GROUP BY ALL),
b AS (SELECT Conductor, date_trunc('month', Fecha) AS m, count(*) FILTER (TipoNovedad = 'Ausentismo') AS absences,
             count(*) FILTER (TipoNovedad = 'Daño a Flota') AS fleet_damage,
             count(*) FILTER (TipoNovedad = 'Infracciones') AS infractions,
             count(*) FILTER (TipoNovedad = 'Accidentalidad') AS accidents, sum(Puntos) AS points
      FROM c GROUP BY ALL)
SELECT k.Conductor AS driver_id, CAST(k.m AS DATE) AS month, coalesce(trips, 0) AS trips, coalesce(hours, 0) AS hours,
       coalesce(km_planned, 0) AS km_planned, coalesce(km_run, 0) AS km_run, coalesce(km_run, 0) / nullif(km_planned, 0) AS km_share,
       coalesce(absences, 0) AS absences, coalesce(fleet_damage, 0) AS fleet_damage, coalesce(infractions, 0) AS infractions,
       coalesce(accidents, 0) AS accidents, coalesce(points, 0) AS points
FROM k LEFT JOIN a USING (Conductor, m) LEFT JOIN b USING (Conductor, m)
WHERE trim(k.Conductor) <> ''
