-- Hourly depot charger use per dispenser.
SELECT Dispensador AS dispenser, date_trunc('hour', FechaActual) AS hour_ts,
       count(DISTINCT idVehiculo) AS buses, count(DISTINCT Bahia) AS bays,
       count(*) FILTER (WHERE estado = 'Cargando') AS charging_polls, count(*) AS polls
FROM (SELECT DISTINCT * FROM charging_polls WHERE Dispensador IS NOT NULL AND estado <> 'Desconectado')
GROUP BY Dispensador, date_trunc('hour', FechaActual)
