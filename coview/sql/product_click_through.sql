WITH t AS (
  SELECT try_cast(regexp_extract(uri, '/([0-9]+)/so-sanh[.]htm$', 1) AS BIGINT) AS v,
         try_cast(regexp_extract(regexp_replace(uri, '/+$', ''), '/([0-9]+)/direct[.]htm$', 1) AS BIGINT) AS k
  FROM page_views),
u AS (SELECT v AS item_id, 1 AS is_view, 0 AS is_click FROM t WHERE v IS NOT NULL
      UNION ALL SELECT k, 0, 1 FROM t WHERE k IS NOT NULL AND v IS NULL),
g AS (SELECT item_id, CAST(sum(is_view) AS BIGINT) AS n_views, CAST(sum(is_click) AS BIGINT) AS n_clicks FROM u GROUP BY 1)
SELECT item_id, n_views, n_clicks, CASE WHEN n_views > 0 THEN CAST(n_clicks AS DOUBLE) / n_views END AS ctr FROM g
