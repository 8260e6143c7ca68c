-- Daily peak load of all chargers: the load at every session start and midnight, by adding up the sessions drawing then.
WITH s AS (SELECT start_local AS a, end_local AS b, energy_kwh * 3600e6 / (epoch_us(end_local) - epoch_us(start_local)) AS kw
           FROM @part_sessions@ x WHERE end_local > start_local AND energy_kwh > 0),
d AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM s),
m AS (SELECT day, day AS at FROM d UNION SELECT date_trunc('day', a), a FROM s),
l AS (SELECT m.day, m.at, coalesce(sum(s.kw), 0) AS kw, count(s.kw) AS n FROM m LEFT JOIN s ON s.a <= m.at AND m.at < s.b GROUP BY ALL),
p AS (SELECT day, max(kw) AS peak FROM l GROUP BY day),
e AS (SELECT d.day, sum(s.kw * (epoch_us(least(s.b, d.day + INTERVAL 1 DAY)) - epoch_us(greatest(s.a, d.day))) / 3600e6) AS kwh
      FROM d JOIN s ON s.a < d.day + INTERVAL 1 DAY AND s.b > d.day GROUP BY d.day)
SELECT CAST(l.day AS DATE) AS day, p.peak AS peak_kw, min(l.at) AS peak_ts, arg_min(l.n, l.at) AS sessions,
       e.kwh AS energy_kwh, e.kwh / (24 * p.peak) AS load_factor
FROM l JOIN p USING (day) JOIN e USING (day) WHERE l.kw >= p.peak - 0.001 GROUP BY l.day, p.peak, e.kwh
