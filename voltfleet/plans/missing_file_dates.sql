-- Per feed, dates of the first quarter of 2024 with no landed file.
WITH landed AS (SELECT DISTINCT substr(archivo, instr(archivo, '_') + 1) AS feed,
                       CAST(try_strptime(substr(archivo, 1, 8), '%Y%m%d') AS DATE) AS day
                FROM telemetry_frames WHERE instr(archivo, '_') > 0),
spine AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT f.feed, s.day FROM (SELECT DISTINCT feed FROM landed) f, spine s
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.feed = f.feed AND l.day = s.day)
