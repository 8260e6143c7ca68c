-- Runs of consecutive P20 frames with the same route per bus and day.
WITH p AS (SELECT vehicle_id, day, read_ts, sent_ts, route_id FROM @part_frames@ f WHERE feed = 'P20'),
s AS (SELECT *, CASE WHEN lag(route_id) OVER w IS NOT DISTINCT FROM route_id
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS st
      FROM p WINDOW w AS (PARTITION BY vehicle_id, day ORDER BY read_ts, sent_ts, route_id NULLS FIRST)),
r AS (SELECT *, sum(st) OVER (PARTITION BY vehicle_id, day ORDER BY read_ts, sent_ts, route_id NULLS FIRST
                             ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT vehicle_id, day, CAST(run AS INTEGER) AS run, any_value(route_id) AS route_id,
       min(read_ts) AS first_ts, max(read_ts) AS last_ts, count(*) AS frames
FROM r GROUP BY vehicle_id, day, run
