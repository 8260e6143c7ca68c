-- Current state per bus at 2024-04-01 06:00 from depot polls and odometer readings.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idVehiculo ORDER BY FechaActual DESC) AS rn
                          FROM charging_polls WHERE FechaActual <= TIMESTAMP '2024-04-01 06:00:00') WHERE rn = 1),
o AS (SELECT AssetNum, arg_max(Reading, ReadingDate) FILTER (WHERE Reading IS NOT NULL) AS odo
      FROM odometer_readings WHERE MeterName = 'ODOMETRO' AND ReadingDate <= TIMESTAMP '2024-04-01 06:00:00'
      GROUP BY AssetNum)
SELECT f.idVehiculo AS bus_id, coalesce(p.estado, 'Desconectado') AS state, p.SOCActual AS soc,
       p.FechaActual AS poll_ts, greatest(CAST(p.kilometrosOdometro AS DOUBLE), o.odo) AS odometer,
       (p.FechaActual IS NOT NULL AND coalesce(p.estado <> 'Desconectado', true)) AS connected
FROM fleet f LEFT JOIN p ON p.idVehiculo = f.idVehiculo LEFT JOIN o ON o.AssetNum = f.CodigoBus
