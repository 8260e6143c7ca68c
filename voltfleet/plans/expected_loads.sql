-- Tables due on each business day of the first quarter of 2024, and those without rows for that day.
WITH c AS (SELECT * FROM @service_calendar@ x WHERE business_day),
k(name, frequency, fixed) AS (VALUES
  ('telemetry_frames', 1, NULL::INTEGER[]), ('bus_activity', 1, NULL), ('charge_sessions', 1, NULL), ('charger_faults', 1, NULL),
  ('charging_polls', 1, NULL), ('odometer_readings', 1, NULL), ('outages', 1, NULL), ('fleet', 7, NULL), ('dispatch_cases', 0, [1, 15]),
  ('breakdown_cases', 0, [1, 15]), ('safety_cases', 0, [1, 15]), ('conduct_cases', 0, [1, 15])),
d(name, day) AS (
  SELECT DISTINCT 'telemetry_frames', CAST(try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S.%f') AS DATE) FROM telemetry_frames
  UNION SELECT 'bus_activity', Fecha FROM bus_activity UNION SELECT 'fleet', FechaEntrada FROM fleet
  UNION SELECT 'charge_sessions', CAST(StartAt AS DATE) FROM charge_sessions
  UNION SELECT 'charger_faults', CAST(ErrorTimestamp AS DATE) FROM charger_faults
  UNION SELECT 'charging_polls', CAST(FechaActual AS DATE) FROM charging_polls
  UNION SELECT 'odometer_readings', CAST(ReadingDate AS DATE) FROM odometer_readings
  UNION SELECT 'dispatch_cases', FechaViaje FROM dispatch_cases UNION SELECT 'breakdown_cases', FInicioDp FROM breakdown_cases
  UNION SELECT 'safety_cases', CAST(FechaReporte AS DATE) FROM safety_cases
  UNION SELECT 'conduct_cases', CAST(FechaNovedad AS DATE) FROM conduct_cases
  UNION SELECT 'outages', CAST(DateCreated AS DATE) FROM outages),
due AS (SELECT c.day, k.name, d.name IS NULL AS missing
        FROM c JOIN k ON CASE WHEN k.fixed IS NOT NULL THEN list_contains(k.fixed, day(c.day)) ELSE k.frequency = 1 OR c.weekday = 1 END
        LEFT JOIN d ON d.name = k.name AND d.day = c.day)
SELECT day, count(*) AS due, list(name ORDER BY name) AS tables, coalesce(list(name ORDER BY name) FILTER (WHERE missing), []) AS missing
FROM due GROUP BY day
