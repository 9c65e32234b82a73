WITH $views, $similarity,
n AS (SELECT * FROM r WHERE rn <= 10),
s AS (SELECT i.user_id, n.id2 AS item_id, count(*) AS n_sources, max(n.score) AS best_score
      FROM i JOIN n ON i.item_id = n.id1 GROUP BY 1, 2),
u AS (SELECT s.*, row_number() OVER (PARTITION BY user_id ORDER BY n_sources DESC, best_score DESC, item_id) AS place
      FROM s ANTI JOIN i USING (user_id, item_id))
SELECT user_id, CAST(place - 1 AS INT) AS pos, item_id, n_sources, best_score FROM u WHERE place <= 10
