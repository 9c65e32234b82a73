WITH $clicks,
lp AS (SELECT DISTINCT partner, product_key FROM partner_products)
SELECT partner, product_key, n_clicks FROM lp JOIN pc USING (product_key)
