WITH $views, $similarity
SELECT id1, id2, score FROM j
