WITH pv AS (
  SELECT event_ts, try_cast(user_id AS BIGINT) AS user_id,
         try_cast(regexp_extract(uri, '/([0-9]+)/so-sanh[.]htm$', 1) AS BIGINT) AS item_id
  FROM page_views
  WHERE regexp_matches(user_id, '^[+-]?[0-9]+$') AND regexp_matches(uri, '/[0-9]+/so-sanh[.]htm$')
    AND event_ts < TIMESTAMPTZ '2015-03-21 00:00:00+07:00'),
i AS (SELECT DISTINCT user_id, item_id FROM pv WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
$similarity
SELECT id1, CAST(rn - 1 AS INT) AS pos, id2, score FROM r WHERE rn <= 10
