-- Next 10,000 km service date per asset as of 2024-04-01.
WITH o AS (SELECT * FROM odometer_readings WHERE MeterName = 'ODOMETRO' AND ReadingDate < TIMESTAMP '2024-04-01 00:00:00'),
l AS (SELECT AssetNum, first(Reading ORDER BY ReadingDate DESC, Reading DESC) AS last_reading
      FROM o WHERE Reading IS NOT NULL GROUP BY AssetNum),
a AS (SELECT AssetNum, avg(Delta) AS daily_avg FROM o WHERE ReadingDate >= TIMESTAMP '2024-03-02 00:00:00' GROUP BY AssetNum)
SELECT l.AssetNum AS asset, l.last_reading, 10000 - l.last_reading % 10000 AS units_to_go, a.daily_avg,
       CASE WHEN a.daily_avg <> 0
            THEN DATE '2024-04-01' + CAST(round((10000 - l.last_reading % 10000) / a.daily_avg) AS INTEGER) END AS next_date
FROM l LEFT JOIN a USING (AssetNum)
