WITH $views, $split
SELECT user_id, list_sort(list(item_id)) AS item_ids FROM d GROUP BY 1
