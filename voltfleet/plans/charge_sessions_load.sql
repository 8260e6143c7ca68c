-- Charger transactions as loaded into an empty target.
SELECT * FROM @part_sessions@
