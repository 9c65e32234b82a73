WITH $views
SELECT DISTINCT user_id, item_id FROM (
  SELECT try_cast(user_id AS BIGINT) AS user_id,
         try_cast(regexp_extract(uri, '/([0-9]+)/so-sanh[.]htm$', 1) AS BIGINT) AS item_id
  FROM page_views
  WHERE regexp_matches(user_id, '^[+-]?[0-9]+$')
    AND regexp_matches(uri, '/[0-9]+/so-sanh[.]htm$')
    AND logged_ts >= make_timestamptz((SELECT mark_ms FROM run_marks WHERE job_name = 'recommendation_refresh') * 1000)
    AND logged_ts < TIMESTAMPTZ '2015-04-01 00:00:00+07:00') t
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
