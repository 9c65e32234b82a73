WITH $views, $similarity
SELECT id1 AS productid, id2 AS productidrelation, CAST(rn - 1 AS INT) AS stt, CAST(2 AS INT) AS relationtype
FROM r WHERE rn <= 10
