-- Km per breakdown and conduct points per 10,000 km.
WITH b AS (SELECT CAST(date_trunc('month', FInmovilizacion) AS DATE) AS month, company_id, count(*) AS breakdowns
           FROM @part_current_breakdowns@ x
           WHERE Estado IS NOT NULL AND Estado <> 'Anulado' AND company_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT CAST(date_trunc('month', FechaNovedad) AS DATE) AS month, company_id, sum(Puntos) AS pts
      FROM @part_current_conduct@ y
      WHERE Estado IS NOT NULL AND Estado <> 'Anulado' AND company_id IS NOT NULL GROUP BY 1, 2)
SELECT k.month, k.company_id, k.km, CAST(coalesce(b.breakdowns, 0) AS BIGINT) AS breakdowns,
       k.km / nullif(b.breakdowns, 0) AS km_per_breakdown,
       CAST(coalesce(c.pts, 0) AS BIGINT) AS conduct_points,
       coalesce(c.pts, 0) * 10000 / nullif(k.km, 0) AS conduct_index
FROM @part_dispatch_km@ k LEFT JOIN b USING (month, company_id) LEFT JOIN c USING (month, company_id)
