WITH $views, $split, $increments
SELECT id1, id2, c FROM inc
