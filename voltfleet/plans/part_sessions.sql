-- One row per charger transaction (finished first, then most energy), in local time.
SELECT TransactionId AS transaction_id, CAST(StartAt - INTERVAL 5 HOUR AS DATE) AS day,
       StartAt - INTERVAL 5 HOUR AS start_local, EndAt - INTERVAL 5 HOUR AS end_local,
       InitialSoCPercent AS initial_soc, EndSoCPercent AS end_soc,
       EndSoCPercent - InitialSoCPercent AS percent_charged,
       (epoch_us(EndAt) - epoch_us(StartAt)) / 1e6 AS charge_seconds,
       EnergyDeliveredKWh AS energy_kwh,
       CASE WHEN substr(lower(trim(ModuleId)), 1, 12) <> '' THEN substr(lower(trim(ModuleId)), 1, 12) END AS module_id,
       CASE WHEN trim(VehicleInfo) NOT IN ('', 'UNKNOWN') THEN trim(VehicleInfo) END AS vehicle_info
FROM (SELECT *, row_number() OVER (PARTITION BY TransactionId
                                   ORDER BY EndAt IS NOT NULL DESC, EnergyDeliveredKWh DESC NULLS LAST) AS rn
      FROM charge_sessions) WHERE rn = 1
