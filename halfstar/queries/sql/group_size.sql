SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id
