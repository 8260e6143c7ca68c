-- Current safety cases (copies collapsed) with their company id.
SELECT *, CASE upper(strip_accents(regexp_replace(trim(Operador), '\s+', ' ', 'g')))
               WHEN 'ELECTROBUS SUR' THEN 231 WHEN 'ELECTROBUS NORTE' THEN 233 END AS company_id
FROM (SELECT DISTINCT * FROM safety_cases)
