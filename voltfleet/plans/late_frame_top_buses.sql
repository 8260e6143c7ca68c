-- Ten buses with the highest share of late P20 frames.
WITH b AS (
  SELECT vehicle_id, count(*) AS frames,
         count(*) FILTER (WHERE epoch(date_trunc('second', sent_ts)) - epoch(date_trunc('second', read_ts)) > 5) AS late_frames
  FROM @part_frames@ f WHERE feed = 'P20' GROUP BY vehicle_id HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY late_frames / frames DESC, frames DESC, vehicle_id) AS INTEGER) AS rank,
       vehicle_id, frames, late_frames, late_frames / frames AS share
FROM b ORDER BY rank LIMIT 10
