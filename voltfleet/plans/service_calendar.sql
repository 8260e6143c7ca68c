-- Calendar of the first quarter of 2024 with its public holidays.
SELECT CAST(d AS DATE) AS day, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(isodow(d) AS INTEGER) AS weekday,
       isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (DATE '2024-01-01', DATE '2024-01-08', DATE '2024-03-25',
                                                  DATE '2024-03-28', DATE '2024-03-29') AS business_day,
       false AS atypical, (SELECT count(DISTINCT CodigoBus) FROM bus_activity WHERE Fecha = CAST(d AS DATE)) AS buses
FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
