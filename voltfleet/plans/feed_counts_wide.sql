-- Daily frames per bus with one column per main feed.
SELECT vehicle_id, day,
       count(*) FILTER (WHERE feed = 'P20') AS p20, count(*) FILTER (WHERE feed = 'P60') AS p60,
       count(*) FILTER (WHERE feed = 'EV1') AS ev1, count(*) FILTER (WHERE feed = 'EV19') AS ev19,
       count(*) FILTER (WHERE feed = 'ALA2') AS ala2, count(*) FILTER (WHERE feed = 'ALA3') AS ala3,
       count(*) FILTER (WHERE feed IS NULL OR feed NOT IN ('P20', 'P60', 'EV1', 'EV19', 'ALA2', 'ALA3')) AS other_feeds,
       count(*) AS total
FROM @part_frames@ f GROUP BY vehicle_id, day
