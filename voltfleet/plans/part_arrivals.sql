-- One timeline row per bus, day and arrival time: the greatest stop, then trip.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY bus_code, day, arrival_ts
                               ORDER BY stop DESC NULLS LAST, trip DESC NULLS LAST) AS rn
  FROM @part_timeline@ t) WHERE rn = 1
