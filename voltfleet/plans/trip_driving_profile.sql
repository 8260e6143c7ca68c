-- Speed, alarms and harsh manoeuvres of every driven trip, from the frames sent during it.
WITH t AS (SELECT IdViaje AS trip_id, any_value(Fecha) AS day, any_value(Conductor) AS driver_id, any_value(Linea) AS line,
                  any_value(Vehiculo) AS vehicle_id, any_value(InicioReal) AS f, any_value(DuracionReal) AS s FROM trips GROUP BY IdViaje),
k AS (SELECT * FROM t WHERE f IS NOT NULL AND s > 0)
SELECT k.trip_id, k.day, k.driver_id, k.line, count(x.read_ts) AS frames, avg(x.speed) FILTER (WHERE x.feed = 'P20') AS mean_speed,
       max(x.speed) AS max_speed, count(*) FILTER (WHERE x.feed LIKE 'ALA%') AS alarms,
       count(*) FILTER (WHERE x.feed IN ('ALA1', 'ALA2')) AS harsh, count(*) FILTER (WHERE x.feed = 'ALA3') AS speeding
FROM k LEFT JOIN @part_frames@ x ON x.vehicle_id = k.vehicle_id AND x.read_ts BETWEEN k.f AND k.f + to_seconds(k.s)
GROUP BY k.trip_id, k.day, k.driver_id, k.line
