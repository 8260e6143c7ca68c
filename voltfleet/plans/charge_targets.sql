-- Tonight's target SOC per plate as of 2024-04-01.
SELECT vehicle_info AS plate, max(day) AS last_full_day,
       CAST(DATE '2024-04-01' - max(day) AS INTEGER) AS days_since,
       CASE WHEN DATE '2024-04-01' - max(day) < 4 THEN 92 ELSE 100 END AS target_soc,
       DATE '2024-04-01' - max(day) > 4 AS alert
FROM @part_sessions@ s WHERE length(vehicle_info) = 6 AND end_soc = 100 GROUP BY vehicle_info
