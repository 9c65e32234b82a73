WITH $views, $split
SELECT user_id, item_id FROM d
