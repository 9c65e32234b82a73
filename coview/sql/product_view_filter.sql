SELECT * FROM page_views WHERE user_id IS NOT NULL AND suffix(uri, 'so-sanh.htm')
