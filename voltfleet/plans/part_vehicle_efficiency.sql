-- Daily kWh per bus, odometer travel and monthly kWh/km with the MAD inlier flag.
WITH r AS (SELECT * FROM @part_resolved@ x WHERE percent_charged > 0),
daily AS (SELECT bus_id, bus_type, day,
                 sum(CASE WHEN energy_kwh = 0
                          THEN percent_charged * CASE bus_type WHEN 'BUSETON' THEN 2.82 WHEN 'PADRON' THEN 3.7 END
                          ELSE energy_kwh END) AS energy_kwh
          FROM r GROUP BY bus_id, bus_type, day),
odo AS (SELECT f.idVehiculo AS bus_id, CAST(o.ReadingDate AS DATE) AS day,
               arg_max(o.Reading, o.ReadingDate) FILTER (WHERE o.Reading IS NOT NULL) AS odometer
        FROM odometer_readings o JOIN fleet f ON f.CodigoBus = o.AssetNum
        WHERE o.MeterName = 'ODOMETRO' GROUP BY f.idVehiculo, CAST(o.ReadingDate AS DATE)),
d AS (SELECT daily.*, odo.odometer,
             odo.odometer - lag(odo.odometer) OVER (PARTITION BY daily.bus_id ORDER BY daily.day) AS travel_km
      FROM daily LEFT JOIN odo ON odo.bus_id = daily.bus_id AND odo.day = daily.day),
k AS (SELECT *, sum(energy_kwh) OVER m / nullif(sum(travel_km) OVER m, 0) AS kwh_per_km
      FROM d WINDOW m AS (PARTITION BY bus_id, date_trunc('month', day))),
med AS (SELECT bus_type, median(kwh_per_km) AS med FROM k WHERE kwh_per_km IS NOT NULL GROUP BY bus_type),
mad AS (SELECT k.bus_type, median(abs(kwh_per_km - med)) AS mad FROM k JOIN med USING (bus_type)
        WHERE kwh_per_km IS NOT NULL GROUP BY k.bus_type)
SELECT k.bus_id, k.day, k.energy_kwh, k.odometer, k.travel_km, k.kwh_per_km,
       coalesce(abs(k.kwh_per_km - med.med) <= 2 * mad.mad, false) AS inlier
FROM k LEFT JOIN med USING (bus_type) LEFT JOIN mad USING (bus_type)
