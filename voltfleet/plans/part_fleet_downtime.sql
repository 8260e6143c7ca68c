-- Outage time split at each daily 05:30 cut (open outages end at 2024-04-01 05:30).
WITH o AS (SELECT *, coalesce(IssueDateClosed, TIMESTAMP '2024-04-01 05:30:00') AS end_ts FROM outages
           WHERE SystemName IS NULL OR trim(SystemName) <> ''),
c AS (SELECT o.*, r.cut FROM o, range(CAST(CAST(o.DateCreated AS DATE) AS TIMESTAMP) + INTERVAL '5 hours 30 minutes',
                                      o.end_ts + INTERVAL 1 MICROSECOND, INTERVAL 1 DAY) r(cut)
      WHERE r.cut >= o.DateCreated AND o.end_ts >= o.DateCreated)
SELECT IssueId AS issue_id, VehiclePlate AS plate, cut AS cut_ts, DateCreated AS created, end_ts,
       CASE WHEN lower(IssueTypeDet) LIKE '%siniestro%' THEN 'Accidente' ELSE IssueTypeDet END AS type,
       SystemName AS system,
       (CASE WHEN cut - INTERVAL 1 DAY < DateCreated THEN (epoch_us(cut) - epoch_us(DateCreated)) / 1e6 ELSE 86400 END)
       + (CASE WHEN cut + INTERVAL 1 DAY > end_ts THEN (epoch_us(end_ts) - epoch_us(cut)) / 1e6 ELSE 0 END) AS seconds,
       (epoch_us(end_ts) - epoch_us(DateCreated)) / 1e6 AS unavailable_s, IssueDateClosed IS NULL AS open
FROM c
