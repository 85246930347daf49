WITH $lines
SELECT * FROM facts
