WITH $views, $split,
i2 AS (SELECT * FROM h UNION ALL SELECT * FROM d)
SELECT x.item_id AS id1, y.item_id AS id2, count(*) AS c
FROM i2 x JOIN i2 y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2
