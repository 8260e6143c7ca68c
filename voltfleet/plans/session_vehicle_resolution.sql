-- Bus of each charging transaction.
SELECT transaction_id, bus_id, bus_type, capacity_kwh, matched_by FROM @part_resolved@
