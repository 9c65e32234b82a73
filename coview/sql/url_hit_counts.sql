SELECT uri, count(*) AS n_hits FROM page_views
WHERE uri IS NOT NULL
  AND event_ts > TIMESTAMPTZ '2015-03-01 00:00:00+07:00' AND event_ts < TIMESTAMPTZ '2015-03-31 23:59:59+07:00'
GROUP BY 1
