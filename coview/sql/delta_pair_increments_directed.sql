WITH $views, $split, $increments
SELECT id1, id2, c FROM inc UNION ALL SELECT id2, id1, c FROM inc
