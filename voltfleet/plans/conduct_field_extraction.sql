-- Route, trip, address, driver and detail from the slash-delimited conduct text.
WITH s AS (SELECT IdIco, list_transform(string_split(Descripcion, '/'), lambda x: trim(x)) AS segs
           FROM @part_current_conduct@ c),
f AS (SELECT IdIco, segs,
             list_filter(segs, lambda x: upper(substr(x, 1, 5)) = 'RUTA ')[1] AS r,
             list_filter(segs, lambda x: upper(substr(x, 1, 6)) = 'VIAJE ')[1] AS v,
             list_filter(segs, lambda x: substr(x, 1, 3) = 'Cl ')[1] AS a,
             list_filter(segs, lambda x: upper(substr(x, 1, 10)) = 'CONDUCTOR ')[1] AS d
      FROM s)
SELECT IdIco AS case_id, nullif(trim(substr(r, 6)), '') AS route,
       TRY_CAST(nullif(trim(substr(v, 7)), '') AS INTEGER) AS trip,
       nullif(a, '') AS address, nullif(trim(substr(d, 11)), '') AS driver_id,
       nullif(segs[-1], '') AS detail
FROM f
