-- Per feed and day: frames, frames within 5 s, share and extreme differences (repeats counted).
WITH t AS (
  SELECT substr(archivo, instr(archivo, '_') + 1) AS feed,
         try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S.%f') AS r,
         try_strptime(fechaHoraEnvioDato, '%d/%m/%Y %H:%M:%S.%f') AS s
  FROM telemetry_frames WHERE instr(archivo, '_') > 0),
d AS (SELECT feed, CAST(r AS DATE) AS day,
             CAST(epoch(date_trunc('second', r)) - epoch(date_trunc('second', s)) AS BIGINT) AS d
      FROM t WHERE r IS NOT NULL AND s IS NOT NULL)
SELECT feed, day, count(*) AS total,
       count(*) FILTER (WHERE d BETWEEN -5 AND 5) AS within_5s,
       count(*) FILTER (WHERE d BETWEEN -5 AND 5) / count(*) AS share,
       max(d) AS max_diff_s, min(d) AS min_diff_s
FROM d GROUP BY feed, day
