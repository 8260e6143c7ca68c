-- Real against planned cycle time, length and speed per route and direction, over trips that covered most of the route.
WITH t AS (SELECT IdViaje, any_value(Linea) AS line, any_value(Sentido) AS direction, any_value(DuracionReal) AS r, any_value(DuracionPlan) AS p,
                  try_cast(regexp_replace(any_value(LongitudRuta), '[^0-9.]', '', 'g') AS DOUBLE) AS length,
                  try_cast(regexp_replace(any_value(DistanciaComputable), '[^0-9.]', '', 'g') AS DOUBLE) AS driven FROM trips GROUP BY IdViaje)
SELECT nullif(split_part(trim(line), ' ', 2), '') AS route, direction, count(*) AS trips, avg(p) / 60 AS planned_min, avg(r) / 60 AS real_min,
       sum(r) / sum(p) AS real_to_planned, avg(length) / 1000 AS route_km, sum(driven) / sum(r) * 3.6 AS speed_kmh
FROM t WHERE r > 0 AND round(driven / nullif(length, 0), 2) > 0.9 GROUP BY ALL
