SELECT relationtype, count(*) AS n_rows, count(DISTINCT productid) AS n_products FROM product_relations GROUP BY 1
