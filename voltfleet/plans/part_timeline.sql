-- Activity timeline: distinct stop events with real and planned timestamps.
SELECT CodigoBus AS bus_code, NumeroBus AS bus_id, Fecha AS day,
       CAST(Fecha AS TIMESTAMP) + (HoraLlegada - CAST(CAST(HoraLlegada AS DATE) AS TIMESTAMP)) AS arrival_ts,
       CAST(Fecha AS TIMESTAMP) + (HoraReferencia - CAST(CAST(HoraReferencia AS DATE) AS TIMESTAMP)) AS planned_ts,
       Linea AS line, SentidoRuta AS direction, Descripcion AS stop, Conductor AS driver_id,
       NombreConductor AS driver_name, ViajeLinea AS trip,
       CASE WHEN trim(AccionRegulacion) <> '' THEN AccionRegulacion END AS regulatory_action
FROM (SELECT DISTINCT * FROM bus_activity)
