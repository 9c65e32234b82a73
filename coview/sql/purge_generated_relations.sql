SELECT id, productid, productidrelation, stt, relationtype FROM product_relations WHERE relationtype <> 2
