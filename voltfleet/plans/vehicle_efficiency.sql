-- Daily vehicle efficiency.
SELECT * FROM @part_vehicle_efficiency@
