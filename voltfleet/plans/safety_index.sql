-- Monthly road-safety index per company.
SELECT * FROM @part_safety_index@
