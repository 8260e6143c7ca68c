-- Monthly breakdown and conduct rates per company.
SELECT * FROM @part_incident_rates@
