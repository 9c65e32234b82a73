WITH $views
SELECT user_id, list_sort(list(item_id)) AS item_ids FROM i GROUP BY 1
