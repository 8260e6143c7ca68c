-- Charger fault episodes split at gaps over 3,600 s, begun by 2024-03-30.
WITH e AS (SELECT DISTINCT * FROM charger_faults),
g AS (SELECT *, CASE WHEN lag(ErrorTimestamp) OVER w IS NULL
                      OR epoch_us(ErrorTimestamp) - epoch_us(lag(ErrorTimestamp) OVER w) > 3600000000
                     THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY ChargeboxAlias, ConnectorId, ErrorDescription ORDER BY ErrorTimestamp, Id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY ChargeboxAlias, ConnectorId, ErrorDescription
                              ORDER BY ErrorTimestamp, Id ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT ChargeboxAlias AS charger, ConnectorId AS connector_id, ErrorDescription AS description,
       min(ErrorTimestamp) AS start_ts, max(ErrorTimestamp) AS end_ts,
       (epoch_us(max(ErrorTimestamp)) - epoch_us(min(ErrorTimestamp))) / 1e6 AS downtime_s,
       count(*) AS errors,
       first(ErrorAlarm ORDER BY ErrorTimestamp, Id) FILTER (WHERE ErrorAlarm IS NOT NULL) AS alarm,
       first(ErrorSource ORDER BY ErrorTimestamp, Id) FILTER (WHERE ErrorSource IS NOT NULL) AS source,
       first(VendorErrorCode ORDER BY ErrorTimestamp, Id) FILTER (WHERE VendorErrorCode IS NOT NULL) AS vendor_code,
       first(TransactionId ORDER BY ErrorTimestamp, Id) FILTER (WHERE trim(TransactionId) <> '') AS transaction_id
FROM n GROUP BY ChargeboxAlias, ConnectorId, ErrorDescription, ep
HAVING CAST(min(ErrorTimestamp) AS DATE) <= DATE '2024-03-30'
