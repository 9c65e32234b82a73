WITH $views
SELECT x.user_id, x.item_id AS id1, y.item_id AS id2
FROM i x JOIN i y ON x.user_id = y.user_id AND x.item_id < y.item_id
