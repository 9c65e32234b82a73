WITH w AS (
  SELECT try_cast(user_id AS BIGINT) AS user_id,
         CASE WHEN regexp_full_match(uri, '(?s).*/([0-9]+)/so-sanh.htm')
              THEN try_cast(regexp_extract(uri, '(?s)^.*/([0-9]+)/so-sanh.htm$', 1) AS BIGINT)
              ELSE -1 END AS item_id
  FROM page_views
  WHERE regexp_matches(user_id, '^[+-]?[0-9]+$') AND suffix(uri, 'so-sanh.htm')),
i AS (SELECT DISTINCT user_id, item_id FROM w WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
v AS (SELECT item_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT x.item_id AS id1, y.item_id AS id2, count(*) AS c
      FROM i x JOIN i y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2),
j AS (SELECT id1, id2, CAST(c // (va.n + vb.n - c) AS DOUBLE) AS score
      FROM p JOIN v va ON va.item_id = id1 JOIN v vb ON vb.item_id = id2),
e AS (SELECT id1, id2, score FROM j UNION ALL SELECT id2, id1, score FROM j),
r AS (SELECT *, row_number() OVER (PARTITION BY id1 ORDER BY score ASC, id2) AS rn FROM e)
SELECT id1, CAST(rn - 1 AS INT) AS pos, id2, score FROM r WHERE rn <= 10
