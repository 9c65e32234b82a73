WITH $views, $similarity
SELECT id1, CAST(rn - 1 AS INT) AS pos, id2, score FROM r WHERE rn <= 10
