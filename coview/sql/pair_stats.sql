WITH $views, $similarity
SELECT id1, id2, a, b, c FROM ps
