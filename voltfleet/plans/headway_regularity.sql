-- Waits per day, line and direction from the gaps between arrivals at each stop.
WITH t AS (SELECT * FROM @part_timeline@),
g AS (SELECT day, line, direction,
             (epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER (PARTITION BY day, line, direction, stop ORDER BY arrival_ts))) / 1e6 AS gap
      FROM t),
p AS (SELECT day, line, direction,
             (epoch_us(planned_ts) - epoch_us(lag(planned_ts) OVER (PARTITION BY day, line, direction, stop ORDER BY planned_ts))) / 1e6 AS gap
      FROM t WHERE planned_ts IS NOT NULL),
r AS (SELECT day, line, direction, count(*) AS arrivals, count(gap) AS gaps, avg(gap) AS mean_gap_s, max(gap) AS longest_gap_s,
             sum(gap * gap) / nullif(2 * sum(gap), 0) AS wait_s FROM g GROUP BY ALL),
q AS (SELECT day, line, direction, sum(gap * gap) / nullif(2 * sum(gap), 0) AS planned_wait_s FROM p GROUP BY ALL)
SELECT r.*, planned_wait_s, wait_s - planned_wait_s AS excess_wait_s
FROM r LEFT JOIN q ON r.day IS NOT DISTINCT FROM q.day AND r.line IS NOT DISTINCT FROM q.line
                  AND r.direction IS NOT DISTINCT FROM q.direction
WHERE gaps > 0
