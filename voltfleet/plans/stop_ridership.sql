-- Mean passengers per day, hour, line, direction and stop at the latest arrival.
WITH f AS (SELECT vehicle_id, day, read_ts, on_board, boarding, alighting FROM @part_frames@ x WHERE feed = 'EV1'),
m AS (SELECT f.*, a.line, a.direction, a.stop FROM f ASOF JOIN @part_arrivals@ a
      ON f.vehicle_id = a.bus_code AND f.day = a.day AND f.read_ts >= a.arrival_ts)
SELECT day, CAST(hour(read_ts) AS INTEGER) AS hour, line, direction, stop,
       avg(on_board) AS avg_on_board, avg(boarding) AS avg_boarding, avg(alighting) AS avg_alighting,
       count(*) AS frames
FROM m GROUP BY day, hour(read_ts), line, direction, stop
