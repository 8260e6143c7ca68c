-- Sessions attached to a bus by module serial, else by plate.
SELECT s.*, coalesce(m.idVehiculo, p.idVehiculo) AS bus_id,
       CASE WHEN m.idVehiculo IS NOT NULL THEN m.TipoBus ELSE p.TipoBus END AS bus_type,
       CASE WHEN m.idVehiculo IS NOT NULL THEN m.CapacidadKWh ELSE p.CapacidadKWh END AS capacity_kwh,
       CASE WHEN m.idVehiculo IS NOT NULL THEN 'module' ELSE 'plate' END AS matched_by
FROM @part_sessions@ s
LEFT JOIN fleet m ON lower(m.ModuloSerial) = s.module_id
LEFT JOIN fleet p ON p.Placa = upper(right(s.vehicle_info, 6))
WHERE m.idVehiculo IS NOT NULL OR p.idVehiculo IS NOT NULL
