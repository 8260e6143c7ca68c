-- Each company's monthly electricity bill shared among its buses by the energy they charged.
WITH e AS (SELECT bus_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(energy_kwh) AS energy_kwh FROM @part_vehicle_efficiency@ x GROUP BY ALL),
k AS (SELECT f.idVehiculo AS bus_id, CAST(date_trunc('month', o.ReadingDate) AS DATE) AS month, sum(o.d) AS km
      FROM (SELECT AssetNum, ReadingDate, any_value(Delta) AS d FROM odometer_readings WHERE MeterName = 'ODOMETRO' GROUP BY ALL) o
      JOIN fleet f ON f.CodigoBus = o.AssetNum GROUP BY ALL),
c AS (SELECT e.*, f.Empresa AS company, k.km, b.total * e.energy_kwh / nullif(sum(e.energy_kwh) OVER (PARTITION BY f.Empresa, e.month), 0) AS cost
      FROM e JOIN fleet f ON f.idVehiculo = e.bus_id LEFT JOIN k ON k.bus_id = e.bus_id AND k.month = e.month
      LEFT JOIN @monthly_energy_bill@ b ON b.month = e.month AND b.company_id = f.IdEmpresa)
SELECT bus_id, month, company, energy_kwh, km, cost, cost / nullif(km, 0) AS cost_per_km FROM c
