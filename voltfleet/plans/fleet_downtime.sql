-- Outage facts per daily cut.
SELECT * FROM @part_fleet_downtime@
