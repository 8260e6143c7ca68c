-- Typed frames: one row per distinct raw row whose read time parses.
SELECT * FROM @part_frames@
