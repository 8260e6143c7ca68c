-- Trip hours per day and company from first to last arrival of each trip.
WITH trips AS (SELECT bus_id, day, trip, (epoch(max(arrival_ts)) - epoch(min(arrival_ts))) / 3600.0 AS h
               FROM @part_timeline@ t GROUP BY bus_id, day, trip)
SELECT day, f.IdEmpresa AS company_id, count(*) AS trips, sum(h) AS hours, count(DISTINCT bus_id) AS buses
FROM trips JOIN fleet f ON f.idVehiculo = trips.bus_id GROUP BY day, f.IdEmpresa
