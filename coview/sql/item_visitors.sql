WITH $views
SELECT item_id, count(*) AS n_visitors FROM i GROUP BY 1
