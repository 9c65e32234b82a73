WITH $clicks,
m AS (SELECT CAST(year(make_timestamp(epoch_us(event_ts) + 25200000000)) * 100
                  + month(make_timestamp(epoch_us(event_ts) + 25200000000)) AS INT) AS year_month, product_key FROM cl),
mc AS (SELECT year_month, product_key, count(*) AS n_clicks FROM m GROUP BY 1, 2),
lp AS (SELECT DISTINCT partner, product_key FROM partner_products)
SELECT partner, year_month, count(*) AS n_products, CAST(sum(n_clicks) AS BIGINT) AS n_clicks
FROM lp JOIN mc USING (product_key) GROUP BY 1, 2
