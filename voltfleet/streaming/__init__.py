"""Structured Streaming versions of the polling jobs.

Each stream reads landed files with a declared schema, keeps its progress in a
checkpoint folder (so a stop and restart neither loses nor repeats a file) and
runs with ``trigger(availableNow=True)``: it processes everything landed so
far, in one or more micro-batches, then stops.  State is bounded by event-time
watermarks; Spark needs ``timestamp`` (not ``timestamp_ntz``) for those, so
event times are cast for the watermark and the outputs keep wall-clock types.
"""
