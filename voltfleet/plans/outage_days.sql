-- Outage days.
SELECT * FROM @part_outage_days@
