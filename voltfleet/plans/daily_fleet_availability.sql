-- Buses down at each morning cut and availability of the active fleet.
WITH d AS (SELECT * FROM @part_fleet_downtime@ x WHERE plate IN (SELECT Placa FROM fleet WHERE Estado = 'ACTIVO')),
act AS (SELECT count(*) AS n FROM fleet WHERE Estado = 'ACTIVO'),
g AS (SELECT CAST(cut_ts AS DATE) AS cut_day, count(DISTINCT plate) AS down,
             count(DISTINCT plate) FILTER (WHERE type = 'Accidente') AS accidents FROM d GROUP BY 1),
s AS (SELECT CAST(x AS DATE) AS cut_day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(x))
SELECT s.cut_day, coalesce(g.down, 0) AS down, act.n AS active, 1 - coalesce(g.down, 0) / nullif(act.n, 0) AS availability,
       coalesce(g.accidents, 0) AS accidents
FROM s LEFT JOIN g USING (cut_day) CROSS JOIN act
