-- Six alarm feeds in one shape, attributed to the latest arrival of the same bus and day.
WITH f AS (SELECT * FROM @part_frames@ x),
burst AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch(date_trunc('second', read_ts)) - epoch(date_trunc('second', prev)) >= gap
                 THEN 1 ELSE 0 END AS st
  FROM (SELECT *, CASE feed WHEN 'ALA2' THEN 10 ELSE 5 END AS gap,
               lag(read_ts) OVER (PARTITION BY feed, vehicle_id, day ORDER BY read_ts, sent_ts) AS prev
        FROM f WHERE feed IN ('ALA2', 'ALA3'))),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY feed, vehicle_id, day ORDER BY read_ts, sent_ts ROWS UNBOUNDED PRECEDING) AS n
  FROM burst),
worn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, day ORDER BY read_ts DESC, sent_ts DESC,
                                              brake_wear_pct DESC, route_id DESC NULLS LAST) AS rn
                 FROM f WHERE feed = 'P60' AND brake_wear_pct <= 15) WHERE rn = 1),
ev AS (
  SELECT vehicle_id, day, read_ts, route_id, latitude, longitude, CAST(NULL AS DOUBLE) AS value,
         alarm_level, 'EV10' AS source, CAST(NULL AS VARCHAR) AS burst_id FROM f WHERE feed = 'EV10'
  UNION ALL
  SELECT vehicle_id, day, read_ts, route_id, latitude, longitude, acceleration, alarm_level, 'ALA1', NULL
  FROM f WHERE feed = 'ALA1'
  UNION ALL
  SELECT vehicle_id, day, read_ts, route_id, latitude, longitude, CAST(anomaly_code AS DOUBLE), alarm_level, 'EV19', NULL
  FROM f WHERE feed = 'EV19' AND anomaly_code <> 4
  UNION ALL
  SELECT vehicle_id, day, read_ts, route_id, latitude, longitude,
         round(CASE feed WHEN 'ALA2' THEN acceleration ELSE speed END), alarm_level, feed,
         vehicle_id || '-' || CAST(day AS VARCHAR) || '-' || CAST(n AS VARCHAR)
  FROM numbered
  UNION ALL
  SELECT vehicle_id, day, read_ts, route_id, latitude, longitude, brake_wear_pct, 'NIV5', 'ALA10', NULL FROM worn)
SELECT ev.vehicle_id, ev.day, ev.read_ts, ev.route_id, ev.latitude, ev.longitude,
       CAST(hour(ev.read_ts) AS INTEGER) AS hour, ev.value, ev.alarm_level, ev.source, ev.burst_id,
       a.arrival_ts, a.driver_id, a.driver_name, a.line
FROM ev ASOF LEFT JOIN @part_arrivals@ a
  ON ev.vehicle_id = a.bus_code AND ev.day = a.day AND ev.read_ts >= a.arrival_ts
