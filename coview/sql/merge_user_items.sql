WITH $views, $split,
i2 AS (SELECT * FROM h UNION ALL SELECT * FROM d)
SELECT user_id, list_sort(list(item_id)) AS item_ids FROM i2 GROUP BY 1
