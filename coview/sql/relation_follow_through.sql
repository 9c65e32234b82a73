WITH $views,
f AS (SELECT user_id, item_id, min(event_ts) AS t FROM pvv GROUP BY 1, 2),
l AS (SELECT DISTINCT productid, productidrelation, relationtype, stt FROM product_relations WHERE productid <> productidrelation),
s AS (SELECT relationtype, stt, count(*) FILTER (x.t IS NOT NULL AND (y.t IS NULL OR y.t > x.t)) AS n_shown,
             count(*) FILTER (y.t > x.t) AS n_followed
      FROM l LEFT JOIN f x ON x.item_id = productid LEFT JOIN f y ON y.user_id = x.user_id AND y.item_id = productidrelation
      GROUP BY 1, 2)
SELECT *, CASE WHEN n_shown > 0 THEN CAST(n_followed AS DOUBLE) / n_shown END AS follow_rate FROM s
