WITH $views
SELECT item_id, list_sort(list(user_id)) AS user_ids FROM i GROUP BY 1
