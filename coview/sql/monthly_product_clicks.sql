WITH $clicks,
m AS (SELECT CAST(year(make_timestamp(epoch_us(event_ts) + 25200000000)) * 100
                  + month(make_timestamp(epoch_us(event_ts) + 25200000000)) AS INT) AS year_month, product_key FROM cl)
SELECT year_month, product_key, count(*) AS n_clicks FROM m GROUP BY 1, 2
