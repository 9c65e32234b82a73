WITH $views
SELECT user_id, item_id FROM i
