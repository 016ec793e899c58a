SELECT * FROM validity_intervals
