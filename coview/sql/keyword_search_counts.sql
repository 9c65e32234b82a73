WITH $search,
c AS (SELECT term, count(*) AS n FROM sr GROUP BY 1),
k AS (SELECT keyword_id, keyword, lower(replace(keyword, ' ', '+')) AS search_form FROM search_keywords)
SELECT keyword_id, keyword, search_form, CAST(coalesce(c.n, 0) AS BIGINT) AS n_searches
FROM k LEFT JOIN c ON c.term = k.search_form
