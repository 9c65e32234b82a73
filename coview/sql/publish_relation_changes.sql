WITH $views, $similarity,
w AS (SELECT id1 AS productid, id2 AS productidrelation, CAST(rn - 1 AS INT) AS stt FROM r WHERE rn <= 10),
s AS (SELECT *, row_number() OVER (PARTITION BY productid, productidrelation ORDER BY id) AS copy
      FROM product_relations WHERE relationtype = 2)
SELECT 'insert' AS action, CAST(NULL AS BIGINT) AS id, productid, productidrelation, stt
FROM w ANTI JOIN s USING (productid, productidrelation)
UNION ALL
SELECT 'update', s.id, productid, productidrelation, w.stt
FROM s JOIN w USING (productid, productidrelation) WHERE copy = 1 AND s.stt IS DISTINCT FROM w.stt
UNION ALL
SELECT 'delete', s.id, s.productid, s.productidrelation, s.stt
FROM s LEFT JOIN w USING (productid, productidrelation) WHERE copy > 1 OR w.productid IS NULL
