-- Weighted monthly score, grade and label per company.
WITH s AS (SELECT month, company_id,
                  coalesce(max(score) FILTER (WHERE indicator = 'safety'), 0) AS safety_score,
                  coalesce(max(score) FILTER (WHERE indicator = 'compliance'), 0) AS compliance_score,
                  coalesce(max(score) FILTER (WHERE indicator = 'punctuality'), 0) AS punctuality_score,
                  coalesce(max(score) FILTER (WHERE indicator = 'km_per_breakdown'), 0) AS breakdown_score,
                  coalesce(max(score) FILTER (WHERE indicator = 'conduct'), 0) AS conduct_score
           FROM @part_score_index@ x GROUP BY 1, 2),
w(f, t, ws, wc, wp, wb, wd, wy) AS (VALUES
   (DATE '2022-04-01', DATE '2023-09-01', 0.1579, 0.3158, 0.1579, 0.1579, 0.2105, 0.0),
   (DATE '2023-10-01', DATE '2024-02-01', 0.15, 0.30, 0.15, 0.15, 0.20, 0.05),
   (DATE '2024-03-01', DATE '2025-09-01', 0.1765, 0.3529, 0.0, 0.1765, 0.2353, 0.0588),
   (DATE '2025-10-01', DATE '2026-12-01', 0.15, 0.30, 0.15, 0.15, 0.20, 0.05)),
j AS (SELECT c.month, c.company_id, coalesce(s.safety_score, 0) AS safety_score,
             coalesce(s.compliance_score, 0) AS compliance_score, coalesce(s.punctuality_score, 0) AS punctuality_score,
             coalesce(s.breakdown_score, 0) AS breakdown_score, coalesce(s.conduct_score, 0) AS conduct_score,
             CAST(w.ws AS DOUBLE) * coalesce(s.safety_score, 0) + CAST(w.wc AS DOUBLE) * coalesce(s.compliance_score, 0)
             + CAST(w.wp AS DOUBLE) * coalesce(s.punctuality_score, 0) + CAST(w.wb AS DOUBLE) * coalesce(s.breakdown_score, 0)
             + CAST(w.wd AS DOUBLE) * coalesce(s.conduct_score, 0) AS total
      FROM @part_compliance_index@ c LEFT JOIN s USING (month, company_id)
      LEFT JOIN w ON c.month BETWEEN w.f AND w.t)
SELECT *, CASE WHEN total >= 90 THEN 'A' WHEN total >= 80 THEN 'B' WHEN total >= 70 THEN 'C'
               WHEN total >= 60 THEN 'D' ELSE 'E' END AS grade,
       CASE WHEN total >= 90 THEN 'SobreSaliente' WHEN total >= 80 THEN 'Aceptable' WHEN total >= 70 THEN 'Deficiente'
            WHEN total >= 60 THEN 'MuyDeficiente' ELSE 'Inaceptable' END AS label
FROM j
