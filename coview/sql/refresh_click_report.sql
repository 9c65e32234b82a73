WITH c AS (
  SELECT CAST(year(make_timestamp(epoch_us(event_ts) + 25200000000)) * 100
              + month(make_timestamp(epoch_us(event_ts) + 25200000000)) AS INT) AS year_month,
         string_split(t, '/')[len(string_split(t, '/')) - 1] AS product_key,
         epoch_us(logged_ts) < (SELECT mark_ms * 1000 FROM run_marks WHERE job_name = 'click_report') AS old
  FROM (SELECT *, regexp_replace(uri, '/+$', '') AS t FROM page_views)
  WHERE suffix(t, 'direct.htm') AND contains(t, '/') AND logged_ts < TIMESTAMPTZ '2015-05-01 00:00:00+07:00'),
g AS (SELECT year_month, product_key, count(*) FILTER (old) AS n_before, count(*) AS n_clicks FROM c GROUP BY 1, 2)
SELECT * FROM g WHERE n_clicks > n_before
