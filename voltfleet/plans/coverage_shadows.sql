-- P20 frames sent over 5 s after reading with a positive latitude, in 10 s bins.
WITH t AS (
  SELECT idVehiculo AS vehicle_id,
         CASE WHEN trim(idRuta) <> '' THEN idRuta END AS route_id,
         try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S.%f') AS r,
         try_strptime(fechaHoraEnvioDato, '%d/%m/%Y %H:%M:%S.%f') AS s,
         TRY_CAST(CASE WHEN trim(localizacionVehiculo.latitud) <> '' THEN localizacionVehiculo.latitud END AS DOUBLE) AS latitude,
         TRY_CAST(CASE WHEN trim(localizacionVehiculo.longitud) <> '' THEN localizacionVehiculo.longitud END AS DOUBLE) AS longitude
  FROM telemetry_frames
  WHERE instr(archivo, '_') > 0 AND substr(archivo, instr(archivo, '_') + 1) = 'P20'),
d AS (SELECT *, CAST(epoch(date_trunc('second', s)) - epoch(date_trunc('second', r)) AS BIGINT) AS delay_s
      FROM t WHERE r IS NOT NULL AND s IS NOT NULL)
SELECT vehicle_id, CAST(r AS DATE) AS day, route_id, latitude, longitude,
       CAST(hour(r) AS INTEGER) AS hour, delay_s, CAST(floor(delay_s / 10) * 10 AS BIGINT) AS bin
FROM d WHERE delay_s > 5 AND latitude > 0
