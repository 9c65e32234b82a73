WITH $views, $split
SELECT item_id, count(*) AS n_visitors FROM d GROUP BY 1
