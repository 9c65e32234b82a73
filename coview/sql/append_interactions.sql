WITH $views, $split
SELECT user_id, item_id FROM h UNION ALL SELECT user_id, item_id FROM d
