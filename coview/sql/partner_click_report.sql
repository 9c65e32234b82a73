WITH $clicks,
lp AS (SELECT DISTINCT partner, product_key FROM partner_products),
m AS (SELECT partner, count(*) AS n_products, sum(n_clicks) AS n_clicks FROM lp JOIN pc USING (product_key) GROUP BY 1)
SELECT partner, CAST(coalesce(m.n_products, 0) AS BIGINT) AS n_products, CAST(coalesce(m.n_clicks, 0) AS BIGINT) AS n_clicks
FROM (SELECT DISTINCT partner FROM partner_products) ps LEFT JOIN m USING (partner)
