-- Severity points per 10,000 executed km.
WITH p AS (SELECT CAST(date_trunc('month', FechaReporte) AS DATE) AS month, company_id,
                  sum(CASE WHEN lower(GravedadEvento) = 'simple' THEN 1
                           WHEN lower(GravedadEvento) LIKE '%lesionado%' THEN 3
                           WHEN lower(GravedadEvento) LIKE '%fallecido%' THEN 18 ELSE 0 END) AS points
           FROM @part_current_safety@ s
           WHERE Estado IS NOT NULL AND Estado <> 'Anulado' AND company_id IS NOT NULL GROUP BY 1, 2)
SELECT k.month, k.company_id, CAST(coalesce(p.points, 0) AS BIGINT) AS points, k.km,
       coalesce(p.points, 0) * 10000 / nullif(k.km, 0) AS index
FROM @part_dispatch_km@ k LEFT JOIN p USING (month, company_id)
