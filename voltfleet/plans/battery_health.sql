-- Monthly state of health and equivalent full cycles per bus.
WITH eff AS (SELECT * FROM @part_vehicle_efficiency@ x),
km AS (SELECT f.idVehiculo AS bus_id, CAST(date_trunc('month', o.ReadingDate) AS DATE) AS month, sum(o.Delta) AS km
       FROM odometer_readings o JOIN fleet f ON f.CodigoBus = o.AssetNum
       WHERE o.MeterName = 'ODOMETRO' GROUP BY 1, 2),
kwh AS (SELECT bus_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(energy_kwh) AS kwh FROM eff GROUP BY 1, 2),
m AS (SELECT coalesce(km.bus_id, kwh.bus_id) AS bus_id, coalesce(km.month, kwh.month) AS month, km.km, kwh.kwh
      FROM km FULL JOIN kwh ON km.bus_id = kwh.bus_id AND km.month = kwh.month),
r AS (SELECT *, CASE WHEN kwh IS NOT NULL THEN sum(kwh) OVER w / nullif(sum(km) FILTER (WHERE kwh IS NOT NULL) OVER w, 0) END AS kpk
      FROM m WINDOW w AS (PARTITION BY bus_id ORDER BY month ROWS UNBOUNDED PRECEDING)),
med AS (SELECT median(kpk) AS med FROM r),
o AS (SELECT r.bus_id, r.month, r.km, coalesce(r.kpk, med.med) AS kwh_per_km FROM r, med WHERE r.km IS NOT NULL),
t AS (SELECT *, km * kwh_per_km AS month_kwh,
             sum(km * kwh_per_km) OVER (PARTITION BY bus_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS total_kwh
      FROM o),
c AS (SELECT idVehiculo, CASE TipoBus WHEN 'BUSETON' THEN 282 WHEN 'PADRON' THEN 383 END AS cap FROM fleet)
SELECT t.bus_id, t.month, t.km, t.kwh_per_km, t.month_kwh, t.total_kwh,
       100 - 20 * t.total_kwh / (0.8 * c.cap * 3500) AS soh,
       round_even(t.total_kwh / (0.8 * c.cap), 0) AS cycles
FROM t JOIN c ON c.idVehiculo = t.bus_id
