-- Monthly electricity bill per company from its hourly meters and the published rates.
WITH m AS (SELECT DISTINCT ON (Clave) energy_meter AS x FROM feed_records WHERE Fuente = 'energy_meter'),
h0 AS (SELECT CASE x.Empresa WHEN 'ELECTROBUS SUR' THEN 231 WHEN 'ELECTROBUS NORTE' THEN 233 ELSE 0 END AS company_id, x.Variable AS kind,
              CAST(date_trunc('month', x.Fecha) AS DATE) AS month, x.Fecha + to_hours(x.Hora) AS hour_ts, sum(x.Kwhr) AS kwh
       FROM m WHERE x.Kwhr IS NOT NULL GROUP BY ALL),
g0 AS (SELECT DISTINCT ON (Clave) energy_rates AS x FROM feed_records WHERE Fuente = 'energy_rates'),
g AS (SELECT x.Mes AS month, CASE x.Empresa WHEN 'ELECTROBUS SUR' THEN 231 WHEN 'ELECTROBUS NORTE' THEN 233 END AS company_id,
             x.Transmision + x.D + x.Pr + x.R AS rates, x.D AS d, x.M AS mult,
             last_value(x.Ipp IGNORE NULLS) OVER (PARTITION BY x.Empresa ORDER BY x.Mes) AS ipp FROM g0),
t AS (SELECT h.*, least(kwh, 4000.0) AS t1, round(g.ipp / 128.63, 9) AS idx
      FROM h0 h LEFT JOIN g ON g.month = h.month AND g.company_id = CASE WHEN h.company_id = 0 THEN 231 ELSE h.company_id END WHERE kind = 'kWhD'),
u AS (SELECT *, least(kwh - t1, 5300.0) AS t2 FROM t),
b AS (SELECT month, company_id, CAST(sum(CAST(kwh AS DECIMAL(20,4))) AS DOUBLE) AS kwh, sum(310.0 * idx * t1 + 330.0 * idx * t2 + (kwh - t1 - t2) * 400.0) AS energy_cost, max(idx) AS max_index
      FROM u GROUP BY ALL),
c AS (SELECT b.*, 10 * max_index * kwh AS index_charge, g.rates * kwh AS regulated_cost, g.d, g.mult
      FROM b LEFT JOIN g ON g.month = b.month AND g.company_id = CASE WHEN b.company_id = 0 THEN 231 ELSE b.company_id END),
r AS (SELECT month, company_id, CAST(sum(CAST(kwh AS DECIMAL(20,4))) AS DOUBLE) AS kvarh FROM h0 WHERE kind = 'kVarhR' GROUP BY ALL),
f AS (SELECT c.month, c.company_id, c.kwh, c.energy_cost, c.max_index, c.index_charge, c.regulated_cost,
             c.energy_cost + c.index_charge + c.regulated_cost AS bus_cost, coalesce(r.kvarh * c.d * c.mult, 0) AS reactive_cost,
             CASE c.company_id WHEN 231 THEN 0.2 * coalesce(o.energy_cost + o.index_charge + o.regulated_cost, 0) ELSE 0 END AS office_share,
             CASE c.company_id WHEN 233 THEN 161403.0 ELSE 139021.0 END AS fixed_charge
      FROM c LEFT JOIN r USING (month, company_id) LEFT JOIN c o ON o.company_id = 0 AND o.month = c.month WHERE c.company_id <> 0)
SELECT *, bus_cost + reactive_cost + office_share + fixed_charge AS total FROM f
