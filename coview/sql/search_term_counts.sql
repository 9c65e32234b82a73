WITH $search
SELECT term, count(*) AS n_searches, count(DISTINCT user_id) AS n_users FROM sr GROUP BY 1
