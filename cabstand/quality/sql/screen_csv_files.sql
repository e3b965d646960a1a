SELECT * FROM csv_verdicts
