WITH $lines
SELECT * FROM parsed
