WITH $views,
h AS (SELECT DISTINCT user_id, item_id FROM pvv WHERE event_ts < TIMESTAMPTZ '2015-04-01 00:00:00+07:00'),
t AS (SELECT DISTINCT user_id, item_id FROM pvv
      WHERE event_ts >= TIMESTAMPTZ '2015-04-01 00:00:00+07:00' AND user_id IN (SELECT user_id FROM h)
      EXCEPT SELECT user_id, item_id FROM h),
v AS (SELECT item_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT x.item_id AS id1, y.item_id AS id2, count(*) AS c
      FROM h x JOIN h y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY 1, 2),
j AS (SELECT id1, id2, CAST(c AS DOUBLE) / (va.n + vb.n - c) AS score
      FROM p JOIN v va ON va.item_id = id1 JOIN v vb ON vb.item_id = id2),
r AS (SELECT *, row_number() OVER (PARTITION BY id1 ORDER BY score DESC, id2) AS rn FROM j),
s AS (SELECT h.user_id, r.id2 AS item_id, count(*) AS n_sources, max(score) AS best
      FROM h JOIN r ON h.item_id = r.id1 AND rn <= 10 GROUP BY 1, 2),
a AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY n_sources DESC, best DESC, item_id) AS place
      FROM s ANTI JOIN h USING (user_id, item_id) WHERE user_id IN (SELECT user_id FROM t)),
b AS (SELECT u.user_id, v.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY v.n DESC, v.item_id) AS place
      FROM (SELECT DISTINCT user_id FROM t) u CROSS JOIN v
      WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.user_id = u.user_id AND h.item_id = v.item_id)),
g AS (SELECT 'co_view' AS method, user_id, item_id FROM a WHERE place <= 10
      UNION ALL SELECT 'most_viewed', user_id, item_id FROM b WHERE place <= 10),
k AS (SELECT method, count(*) AS n_hits, count(DISTINCT user_id) AS hit_users FROM g JOIN t USING (user_id, item_id) GROUP BY 1),
m AS (SELECT method, n_users, n_test, (SELECT count(*) FROM g WHERE g.method = x.method) AS n_given,
             coalesce(n_hits, 0) AS n_hits, coalesce(hit_users, 0) AS hit_users
      FROM (VALUES ('co_view'), ('most_viewed')) x(method)
      CROSS JOIN (SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_test FROM t) LEFT JOIN k USING (method))
SELECT method, n_users, n_test, n_given, n_hits, CAST(n_hits AS DOUBLE) / nullif(n_given, 0) AS precision,
       CAST(n_hits AS DOUBLE) / nullif(n_test, 0) AS recall, CAST(hit_users AS DOUBLE) / nullif(n_users, 0) AS hit_rate
FROM m
