WITH $views, $similarity
SELECT id1, id2, c FROM p
