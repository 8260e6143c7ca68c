-- Activity timeline.
SELECT * FROM @part_timeline@
