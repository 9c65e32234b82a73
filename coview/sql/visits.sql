WITH r AS (SELECT DISTINCT try_cast(user_id AS BIGINT) AS user_id, event_ts, uri, regexp_replace(uri, '/+$', '') AS t
      FROM page_views WHERE regexp_matches(user_id, '^[+-]?[0-9]+$') AND try_cast(user_id AS BIGINT) IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts) > 1800000000
             THEN 1 ELSE 0 END AS fresh FROM r),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM g)
SELECT user_id, min(event_ts) AS started, max(event_ts) AS ended, count(*) AS n_pages,
       count(*) FILTER (try_cast(regexp_extract(uri, '/([0-9]+)/so-sanh[.]htm$', 1) AS BIGINT) IS NOT NULL) AS n_product_views,
       count(*) FILTER (regexp_matches(uri, '^.*/s/(.*)[.]htm$')) AS n_searches,
       count(*) FILTER (suffix(t, 'direct.htm') AND contains(t, '/')) AS n_click_outs
FROM v GROUP BY user_id, visit
