-- Last known non-zero position carried forward per bus in read order.
WITH f AS (SELECT vehicle_id, read_ts, sent_ts, feed, latitude, longitude,
                  (latitude IS NOT NULL AND longitude IS NOT NULL AND latitude > 0) AS known
           FROM @part_frames@ x),
g AS (SELECT *, count(*) FILTER (WHERE known) OVER (PARTITION BY vehicle_id ORDER BY read_ts, sent_ts, feed, latitude NULLS FIRST, longitude NULLS FIRST
                                                    ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT vehicle_id, read_ts, sent_ts, feed,
       CASE WHEN grp > 0 THEN first_value(latitude) OVER (PARTITION BY vehicle_id, grp ORDER BY read_ts, sent_ts, feed, latitude NULLS FIRST, longitude NULLS FIRST) END AS latitude_filled,
       CASE WHEN grp > 0 THEN first_value(longitude) OVER (PARTITION BY vehicle_id, grp ORDER BY read_ts, sent_ts, feed, latitude NULLS FIRST, longitude NULLS FIRST) END AS longitude_filled,
       NOT known AS filled
FROM g
