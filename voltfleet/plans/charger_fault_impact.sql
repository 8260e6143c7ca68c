-- Sessions hit per charger fault description and the charge gained against sessions without faults.
WITH s AS (SELECT CAST(transaction_id AS VARCHAR) AS id, percent_charged FROM @part_sessions@),
f AS (SELECT DISTINCT ON (Id) * FROM charger_faults),
h AS (SELECT DISTINCT ErrorDescription AS description, s.* FROM f JOIN s ON s.id = trim(f.TransactionId)),
w AS (SELECT description, count(*) AS sessions, avg(percent_charged) AS soc_gained FROM h GROUP BY ALL),
n AS (SELECT ErrorDescription AS description, count(*) AS faults, count(DISTINCT (ChargeboxAlias, ConnectorId)) AS connectors
      FROM f GROUP BY ALL),
c AS (SELECT avg(percent_charged) AS clean_soc_gained FROM s WHERE id NOT IN (SELECT id FROM h))
SELECT n.description, faults, connectors, coalesce(sessions, 0) AS sessions, soc_gained,
       clean_soc_gained,
       clean_soc_gained - soc_gained AS soc_lost
FROM n CROSS JOIN c LEFT JOIN w ON n.description IS NOT DISTINCT FROM w.description
