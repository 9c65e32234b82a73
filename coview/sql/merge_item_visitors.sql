WITH $views, $split,
i2 AS (SELECT * FROM h UNION ALL SELECT * FROM d)
SELECT item_id, count(*) AS n_visitors FROM i2 GROUP BY 1
