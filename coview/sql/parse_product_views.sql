WITH $views
SELECT event_ts, user_id, item_id FROM pvv
