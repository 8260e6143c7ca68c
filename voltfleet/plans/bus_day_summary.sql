-- One row per fleet bus and day with frames, alarms, km, energy and outage flag.
WITH f AS (SELECT b.idVehiculo AS bus_id, x.day, count(*) AS frames, count(*) FILTER (WHERE x.feed LIKE 'ALA%') AS alarms
           FROM @part_frames@ x JOIN fleet b ON b.CodigoBus = x.vehicle_id GROUP BY 1, 2),
k AS (SELECT b.idVehiculo AS bus_id, CAST(o.ReadingDate AS DATE) AS day, sum(o.Delta) AS km
      FROM odometer_readings o JOIN fleet b ON b.CodigoBus = o.AssetNum WHERE o.MeterName = 'ODOMETRO' GROUP BY 1, 2),
e AS (SELECT bus_id, day, energy_kwh FROM @part_vehicle_efficiency@ y),
d AS (SELECT DISTINCT b.idVehiculo AS bus_id, z.day FROM @part_outage_days@ z JOIN fleet b ON b.Placa = z.plate),
keys AS (SELECT bus_id, day FROM f UNION SELECT bus_id, day FROM k UNION SELECT bus_id, day FROM e
         UNION SELECT bus_id, day FROM d)
SELECT keys.bus_id, b.CodigoBus AS bus_code, keys.day, coalesce(f.frames, 0) AS frames, coalesce(f.alarms, 0) AS alarms,
       k.km, e.energy_kwh, d.bus_id IS NOT NULL AS down
FROM keys JOIN fleet b ON b.idVehiculo = keys.bus_id
LEFT JOIN f USING (bus_id, day) LEFT JOIN k USING (bus_id, day) LEFT JOIN e USING (bus_id, day)
LEFT JOIN d USING (bus_id, day)
WHERE keys.day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
