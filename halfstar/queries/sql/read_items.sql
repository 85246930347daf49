WITH $lines
SELECT item_id, title, genres FROM listed
