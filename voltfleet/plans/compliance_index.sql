-- Monthly service compliance per company.
SELECT * FROM @part_compliance_index@
