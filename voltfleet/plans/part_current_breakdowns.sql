-- Current breakdown cases with their company id.
SELECT * EXCLUDE (rn),
       CASE upper(strip_accents(regexp_replace(trim(Empresa), '\s+', ' ', 'g')))
            WHEN 'ELECTROBUS SUR' THEN 231 WHEN 'ELECTROBUS NORTE' THEN 233 END AS company_id
FROM (SELECT *, row_number() OVER (PARTITION BY IdDpv ORDER BY
             CASE Etapa WHEN '4' THEN 3 WHEN '1' THEN 2 WHEN '0' THEN 1 ELSE 0 END DESC) AS rn
      FROM breakdown_cases) WHERE rn = 1
