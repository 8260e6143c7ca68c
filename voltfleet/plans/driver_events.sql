-- Driver-attributed alarm events.
SELECT * FROM @part_driver_events@
