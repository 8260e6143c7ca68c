-- Piecewise-linear scores of the five indices against their thresholds.
WITH v AS (
  SELECT month, company_id, 'safety' AS indicator, index AS value FROM @part_safety_index@ a
  UNION ALL SELECT month, company_id, 'compliance', index FROM @part_compliance_index@ b
  UNION ALL SELECT month, company_id, 'punctuality', index FROM @part_punctuality_index@ c
  UNION ALL SELECT month, company_id, 'km_per_breakdown', km_per_breakdown FROM @part_incident_rates@ d
  UNION ALL SELECT month, company_id, 'conduct', conduct_index FROM @part_incident_rates@ e),
t(indicator, dir, s, c) AS (VALUES ('safety', 'lower', 0.63, 0.85), ('compliance', 'higher', 0.98, 0.95),
      ('punctuality', 'higher', 0.90, 0.75), ('km_per_breakdown', 'higher', 10000.0, 7000.0),
      ('conduct', 'lower', 11.0, 30.0))
SELECT v.month, v.company_id, v.indicator, CAST(v.value AS DOUBLE) AS value,
       CAST(CASE WHEN v.value IS NULL THEN CASE WHEN v.indicator = 'km_per_breakdown' THEN 100 ELSE 0 END
            WHEN t.dir = 'higher' THEN
              CASE WHEN v.value >= t.s THEN 100 WHEN v.value > t.c THEN 60 + 40 * (v.value - t.c) / (t.s - t.c)
                   WHEN v.value = t.c THEN 60 ELSE 0 END
            ELSE
              CASE WHEN v.value <= t.s THEN 100 WHEN v.value < t.c THEN 60 + 40 * (t.c - v.value) / (t.c - t.s)
                   WHEN v.value = t.c THEN CASE WHEN v.indicator = 'safety' THEN 0 ELSE 60 END ELSE 0 END
       END AS DOUBLE) AS score
FROM v JOIN t USING (indicator)
WHERE v.month <= DATE '2026-12-31'
