-- One row per outage and calendar day it touches (open outages end 2024-04-01).
SELECT IssueId AS issue_id, CAST(r.d AS DATE) AS day, VehiclePlate AS plate, IssueTypeDet AS type,
       CAST(r.d AS DATE) = CAST(DateCreated AS DATE) AS first_day,
       CAST(r.d AS DATE) = coalesce(CAST(IssueDateClosed AS DATE), DATE '2024-04-01') AS last_day
FROM outages, range(CAST(DateCreated AS DATE), coalesce(CAST(IssueDateClosed AS DATE), DATE '2024-04-01') + 1,
                    INTERVAL 1 DAY) r(d)
