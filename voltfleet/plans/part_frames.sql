-- Typed, deduplicated telemetry frames (rows with an unparseable read time dropped).
WITH raw AS (SELECT DISTINCT * FROM telemetry_frames)
SELECT idVehiculo AS vehicle_id,
       CASE WHEN trim(idRuta) <> '' THEN idRuta END AS route_id,
       try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S.%f') AS read_ts,
       try_strptime(fechaHoraEnvioDato, '%d/%m/%Y %H:%M:%S.%f') AS sent_ts,
       CAST(try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S.%f') AS DATE) AS day,
       CASE WHEN instr(archivo, '_') > 0 THEN substr(archivo, instr(archivo, '_') + 1) END AS feed,
       CAST(try_strptime(substr(archivo, 1, 8), '%Y%m%d') AS DATE) AS file_date,
       TRY_CAST(CASE WHEN trim(localizacionVehiculo.latitud) <> '' THEN localizacionVehiculo.latitud END AS DOUBLE) AS latitude,
       TRY_CAST(CASE WHEN trim(localizacionVehiculo.longitud) <> '' THEN localizacionVehiculo.longitud END AS DOUBLE) AS longitude,
       codigoEvento AS event_code, codigoAlarma AS alarm_code, nivelAlarma AS alarm_level,
       codigoComportamientoAnomalo AS anomaly_code, aceleracionVehiculo AS acceleration,
       velocidadVehiculo AS speed, estadoDesgasteFrenos AS brake_wear_pct,
       estimacionOcupacionAbordo AS on_board, estimacionOcupacionBajan AS alighting,
       estimacionOcupacionSuben AS boarding
FROM raw
WHERE try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S.%f') IS NOT NULL
