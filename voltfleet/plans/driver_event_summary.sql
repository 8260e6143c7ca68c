-- Monthly safety-event profile per driver.
SELECT driver_id, CAST(date_trunc('month', read_ts) AS DATE) AS month,
       count(*) FILTER (WHERE source = 'EV10') AS accidents,
       count(*) FILTER (WHERE source = 'ALA1') AS harsh_acceleration,
       count(*) FILTER (WHERE source = 'EV19') AS anomalies,
       count(DISTINCT burst_id) FILTER (WHERE source = 'ALA2') AS braking_bursts,
       count(DISTINCT burst_id) FILTER (WHERE source = 'ALA3') AS speeding_bursts,
       count(*) FILTER (WHERE source = 'ALA10') AS brake_wear_days,
       count(DISTINCT vehicle_id) AS buses
FROM @part_driver_events@ e WHERE driver_id IS NOT NULL
GROUP BY driver_id, date_trunc('month', read_ts)
