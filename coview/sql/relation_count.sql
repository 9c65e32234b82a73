SELECT count(*) AS n_rows FROM product_relations
