-- Cancelled, short and added dispatches per day and main line, with regulatory actions and upheld driver incidents.
WITH cd AS (SELECT * FROM @part_current_dispatch@ x WHERE coalesce(lower(Cumplimiento) <> 'descartado', true)),
d AS (SELECT Vehiculo AS bus_code, FechaViaje AS day,
             CASE WHEN lower(Cumplimiento) = 'no cumplido' THEN 'cancelled'
                  WHEN KmProgramado IS NULL AND KmDefinitivo > 0 THEN 'added'
                  WHEN KmDefinitivo > 0 AND KmDefinitivo < KmProgramado * 0.95 THEN 'partial' END AS kind,
             KmProgramado AS p, KmDefinitivo AS k FROM cd),
t AS (SELECT * FROM @part_timeline@ y),
c AS (SELECT bus_code, day, line, count(*) AS n FROM t GROUP BY 1, 2, 3),
ml AS (SELECT bus_code, day, line FROM (SELECT *, row_number() OVER (PARTITION BY bus_code, day
                                        ORDER BY n DESC, line DESC NULLS LAST) AS rn FROM c) WHERE rn = 1),
g AS (SELECT d.day, ml.line, count(*) AS dispatches, count(*) FILTER (WHERE kind = 'cancelled') AS cancelled,
             count(*) FILTER (WHERE kind = 'partial') AS partial, count(*) FILTER (WHERE kind = 'added') AS added,
             coalesce(sum(greatest(p - coalesce(k, 0), 0)) FILTER (WHERE kind IN ('cancelled', 'partial')), 0) AS km_lost,
             coalesce(sum(k) FILTER (WHERE kind = 'added'), 0) AS km_added
      FROM d LEFT JOIN ml ON ml.bus_code = d.bus_code AND ml.day = d.day GROUP BY d.day, ml.line),
i AS (SELECT day, line, count(*) FILTER (WHERE regulatory_action = 'Vuelta corta') AS short_turns,
             count(*) FILTER (WHERE regulatory_action = 'Salida anticipada') AS early_departures,
             count(*) FILTER (WHERE regulatory_action = 'Expresado') AS expressed,
             count(*) FILTER (WHERE regulatory_action = 'Retoma en via') AS resumed_en_route,
             count(*) FILTER (WHERE regulatory_action = 'Cambio de ruta') AS route_changes,
             count(*) FILTER (WHERE regulatory_action NOT IN ('Vuelta corta', 'Salida anticipada', 'Expresado',
                                                              'Retoma en via', 'Cambio de ruta')) AS other_actions
      FROM t WHERE regulatory_action IS NOT NULL GROUP BY 1, 2),
n AS (SELECT DISTINCT ON (n.IdNovedad) n.* FROM (SELECT driver_incidents AS n FROM feed_records WHERE driver_incidents IS NOT NULL)),
u AS (SELECT n.Fecha AS day, ml.line, count(*) FILTER (TipoNovedad = 'Ausentismo') AS absences,
             count(*) FILTER (TipoNovedad = 'Daño a Flota') AS fleet_damage,
             count(*) FILTER (TipoNovedad = 'Infracciones') AS infractions, count(*) FILTER (TipoNovedad = 'Accidentalidad') AS accidents
      FROM n LEFT JOIN ml ON ml.bus_code = n.Vehiculo AND ml.day = n.Fecha
      WHERE Procede = 'SI' AND TipoNovedad IN ('Ausentismo', 'Daño a Flota', 'Infracciones', 'Accidentalidad') GROUP BY 1, 2),
k AS (SELECT day, line FROM g UNION SELECT day, line FROM i UNION SELECT day, line FROM u)
SELECT k.day, k.line, coalesce(g.dispatches, 0) AS dispatches,
       coalesce(g.cancelled, 0) AS cancelled, coalesce(g.partial, 0) AS partial, coalesce(g.added, 0) AS added,
       coalesce(g.km_lost, 0) AS km_lost, coalesce(g.km_added, 0) AS km_added, coalesce(i.short_turns, 0) AS short_turns, coalesce(i.early_departures, 0) AS early_departures,
       coalesce(i.expressed, 0) AS expressed, coalesce(i.resumed_en_route, 0) AS resumed_en_route,
       coalesce(i.route_changes, 0) AS route_changes, coalesce(i.other_actions, 0) AS other_actions,
       coalesce(absences, 0) AS absences, coalesce(fleet_damage, 0) AS fleet_damage, coalesce(infractions, 0) AS infractions, coalesce(accidents, 0) AS accidents
FROM k LEFT JOIN g ON g.day = k.day AND g.line IS NOT DISTINCT FROM k.line
LEFT JOIN i ON i.day = k.day AND i.line IS NOT DISTINCT FROM k.line
LEFT JOIN u ON u.day = k.day AND u.line IS NOT DISTINCT FROM k.line
