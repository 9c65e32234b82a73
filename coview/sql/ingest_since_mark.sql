WITH $views
SELECT DISTINCT user_id, item_id FROM pvv
WHERE event_ts >= make_timestamptz((SELECT mark_ms FROM run_marks WHERE job_name = 'recommendation_refresh') * 1000)
  AND event_ts < TIMESTAMPTZ '2015-04-01 00:00:00+07:00'
