WITH $views
SELECT item_id AS id, string_agg(CAST(user_id AS VARCHAR) || ',', '' ORDER BY user_id) AS list FROM i GROUP BY 1
