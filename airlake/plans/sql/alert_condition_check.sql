-- Is any value over 100 stamped within the closed interval?
SELECT EXISTS (
    SELECT 1 FROM monitored_values
    WHERE value > 100 AND record_timestamp BETWEEN TIMESTAMP '2023-03-03 12:00:00' AND TIMESTAMP '2023-03-03 12:01:00'
) AS triggered
