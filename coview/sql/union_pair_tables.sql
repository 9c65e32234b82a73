WITH $views, $similarity
SELECT id1, id2, a, b, c FROM ps
UNION ALL
SELECT id1, id2, NULL, NULL, NULL FROM ps
