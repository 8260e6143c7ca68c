-- Row count and newest business date of each table load.
SELECT 'telemetry_frames' AS table_name, count(*) AS rows,
       max(CAST(try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S.%f') AS DATE)) AS newest,
       CAST(NULL AS VARCHAR) AS error FROM telemetry_frames
UNION ALL SELECT 'bus_activity', count(*), max(Fecha), NULL FROM bus_activity
UNION ALL SELECT 'fleet', count(*), max(FechaEntrada), NULL FROM fleet
UNION ALL SELECT 'charge_sessions', count(*), max(CAST(StartAt AS DATE)), NULL FROM charge_sessions
UNION ALL SELECT 'charger_faults', count(*), max(CAST(ErrorTimestamp AS DATE)), NULL FROM charger_faults
UNION ALL SELECT 'charging_polls', count(*), max(CAST(FechaActual AS DATE)), NULL FROM charging_polls
UNION ALL SELECT 'odometer_readings', count(*), max(CAST(ReadingDate AS DATE)), NULL FROM odometer_readings
UNION ALL SELECT 'dispatch_cases', count(*), max(FechaViaje), NULL FROM dispatch_cases
UNION ALL SELECT 'breakdown_cases', count(*), max(FInicioDp), NULL FROM breakdown_cases
UNION ALL SELECT 'safety_cases', count(*), max(CAST(FechaReporte AS DATE)), NULL FROM safety_cases
UNION ALL SELECT 'conduct_cases', count(*), max(CAST(FechaNovedad AS DATE)), NULL FROM conduct_cases
UNION ALL SELECT 'outages', count(*), max(CAST(DateCreated AS DATE)), NULL FROM outages
