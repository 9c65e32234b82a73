WITH $views
SELECT user_id AS id, string_agg(CAST(item_id AS VARCHAR) || ',', '' ORDER BY item_id) AS list FROM i GROUP BY 1
