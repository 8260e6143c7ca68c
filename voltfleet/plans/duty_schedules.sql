-- Duty blocks per service day of drivers, vehicles and pieces of work, from the planned trips.
WITH t AS (SELECT IdViaje, any_value(Fecha) AS day, any_value(Conductor) AS driver_id, any_value(Vehiculo) AS bus_code, any_value(Pieza) AS piece,
                  any_value(InicioPlan) AS a, any_value(FinPlan) AS b, any_value(EstadoOperacion) AS state FROM trips GROUP BY IdViaje),
k AS (SELECT * FROM t WHERE state IS DISTINCT FROM 'Eliminado'),
g AS (SELECT 'driver' AS block_type, day, driver_id, NULL AS bus_code, NULL::INTEGER AS piece, min(a) AS a, max(b) AS b, sum(b - a) AS s, count(*) AS trips
      FROM k WHERE driver_id IS NOT NULL GROUP BY day, driver_id
      UNION ALL SELECT 'vehicle', day, NULL, bus_code, NULL, min(a), max(b), sum(b - a), count(*) FROM k GROUP BY day, bus_code
      UNION ALL SELECT 'piece', day, driver_id, NULL, piece, min(a), max(b), sum(b - a), count(*)
      FROM k WHERE driver_id IS NOT NULL GROUP BY day, driver_id, piece)
SELECT block_type, day, driver_id, bus_code, piece, day + to_seconds(a) AS start_ts, day + to_seconds(b) AS end_ts, (b - a) / 3600.0 AS hours,
       s / 3600.0 AS driving_hours, trips
FROM g
