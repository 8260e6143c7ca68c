-- Infraction category per current conduct case: type map first, else first keyword in the text.
WITH c AS (SELECT IdIco, Puntos, upper(strip_accents(regexp_replace(trim(TipoNovedad), '\s+', ' ', 'g'))) AS ty,
                  upper(strip_accents(regexp_replace(trim(Descripcion), '\s+', ' ', 'g'))) AS tx
           FROM @part_current_conduct@ x),
m AS (SELECT *, CASE ty WHEN 'EXCESO DE VELOCIDAD' THEN 'velocidad' WHEN 'USO DE CELULAR' THEN 'distraccion'
                  WHEN 'NO DETENERSE EN PARADERO' THEN 'paradero' WHEN 'PUERTAS ABIERTAS EN MARCHA' THEN 'puertas'
                  WHEN 'TRATO INADECUADO AL USUARIO' THEN 'servicio' WHEN 'DESVIO DE RUTA' THEN 'ruta'
                  WHEN 'FRENADO BRUSCO' THEN 'conduccion' WHEN 'ABANDONO DEL VEHICULO' THEN 'abandono'
                  WHEN 'FUMAR EN EL VEHICULO' THEN 'conducta' WHEN 'INCUMPLIMIENTO DE HORARIO' THEN 'horario' END AS by_type,
             CASE WHEN tx LIKE '%VELOCIDAD%' THEN 'VELOCIDAD' WHEN tx LIKE '%CELULAR%' THEN 'CELULAR'
                  WHEN tx LIKE '%PARADERO%' THEN 'PARADERO' WHEN tx LIKE '%PUERTAS%' THEN 'PUERTAS'
                  WHEN tx LIKE '%TRATO%' THEN 'TRATO' WHEN tx LIKE '%DESVIO%' THEN 'DESVIO'
                  WHEN tx LIKE '%FRENADO%' THEN 'FRENADO' WHEN tx LIKE '%ABANDONO%' THEN 'ABANDONO'
                  WHEN tx LIKE '%FUMAR%' THEN 'FUMAR' WHEN tx LIKE '%HORARIO%' THEN 'HORARIO' ELSE 'otro' END AS kw
      FROM c),
k(word, cat) AS (VALUES ('VELOCIDAD', 'velocidad'), ('CELULAR', 'distraccion'), ('PARADERO', 'paradero'),
      ('PUERTAS', 'puertas'), ('TRATO', 'servicio'), ('DESVIO', 'ruta'), ('FRENADO', 'conduccion'),
      ('ABANDONO', 'abandono'), ('FUMAR', 'conducta'), ('HORARIO', 'horario'), ('otro', 'otro'))
SELECT m.IdIco AS case_id, coalesce(m.by_type, k1.cat) AS category,
       CASE WHEN m.by_type IS NOT NULL THEN k2.word ELSE m.kw END AS keyword,
       CASE WHEN m.by_type IS NOT NULL THEN 'type' ELSE 'text' END AS matched_by, m.Puntos AS points
FROM m LEFT JOIN k k1 ON k1.word = m.kw LEFT JOIN k k2 ON k2.cat = m.by_type
