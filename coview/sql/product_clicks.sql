WITH $clicks
SELECT product_key, n_clicks FROM pc
