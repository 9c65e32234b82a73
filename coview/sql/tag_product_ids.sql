SELECT *, CASE WHEN regexp_full_match(uri, '(?s).*/([0-9]+)/so-sanh.htm')
               THEN regexp_extract(uri, '(?s)^.*/([0-9]+)/so-sanh.htm$', 1) END AS item_key
FROM page_views
