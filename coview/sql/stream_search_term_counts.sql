WITH $search
SELECT term, count(*) AS n_searches FROM sr GROUP BY 1
