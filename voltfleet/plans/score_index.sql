-- Scores per month, company and indicator.
SELECT * FROM @part_score_index@
