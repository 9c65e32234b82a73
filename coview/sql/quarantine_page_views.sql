SELECT *, CASE
    WHEN user_id IS NULL THEN 'null_user'
    WHEN NOT regexp_matches(user_id, '^[+-]?[0-9]+$') OR try_cast(user_id AS BIGINT) IS NULL THEN 'bad_user'
    ELSE 'bad_item' END AS reason
FROM page_views
WHERE suffix(uri, 'so-sanh.htm')
  AND (user_id IS NULL OR NOT regexp_matches(user_id, '^[+-]?[0-9]+$') OR try_cast(user_id AS BIGINT) IS NULL
       OR try_cast(regexp_extract(uri, '/([0-9]+)/so-sanh[.]htm$', 1) AS BIGINT) IS NULL)
