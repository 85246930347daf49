WITH $lines
SELECT string_split(line, '::')[1] AS item_id, title, genres FROM listed
