WITH $search,
m AS (SELECT CAST(year(make_timestamp(epoch_us(event_ts) + 25200000000)) * 100
                  + month(make_timestamp(epoch_us(event_ts) + 25200000000)) AS INT) AS year_month, term
      FROM sr WHERE term <> ''),
g AS (SELECT year_month, term, count(*) AS n_searches FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY n_searches DESC, term) AS rk FROM g)
SELECT year_month, CAST(rk AS INT) AS rank, term, n_searches FROM r WHERE rk <= 10
