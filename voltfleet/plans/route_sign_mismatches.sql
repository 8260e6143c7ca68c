-- In-trip P60 frames showing a route other than the scheduled line, with no regulatory action.
WITH f AS (SELECT vehicle_id, day, read_ts, route_id, latitude, longitude, replace(vehicle_id, '-', '') AS bus
           FROM @part_frames@ x WHERE feed = 'P60'),
t AS (SELECT replace(bus_code, '-', '') AS bus, * FROM @part_timeline@ y),
a AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY bus, arrival_ts ORDER BY stop DESC NULLS LAST, trip DESC NULLS LAST) AS rn
        FROM t) WHERE rn = 1),
m AS (SELECT f.*, a.line, a.direction, a.stop, a.driver_id, a.regulatory_action
      FROM f ASOF JOIN a ON f.bus = a.bus AND f.read_ts >= a.arrival_ts),
trips AS (SELECT bus, day, trip, min(arrival_ts) AS lo, max(arrival_ts) AS hi FROM t GROUP BY bus, day, trip)
SELECT vehicle_id, read_ts, route_id, latitude, longitude, line, direction, stop, driver_id
FROM m
WHERE NOT (coalesce(route_id = line, false) OR regulatory_action IS NOT NULL)
  AND EXISTS (SELECT 1 FROM trips x WHERE x.bus = m.bus AND x.day = m.day AND m.read_ts BETWEEN x.lo AND x.hi)
