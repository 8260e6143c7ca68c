-- Monthly punctuality per company.
SELECT * FROM @part_punctuality_index@
