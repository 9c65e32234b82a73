WITH $search,
q AS (SELECT try_cast(user_id AS BIGINT) AS u, event_ts, term, CAST((event_ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS day
      FROM sr WHERE term <> '' AND regexp_matches(user_id, '^[+-]?[0-9]+$')),
c AS (SELECT row_number() OVER () AS click, event_ts, CAST((event_ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS day,
             CASE WHEN regexp_matches(user_id, '^[+-]?[0-9]+$') THEN try_cast(user_id AS BIGINT) END AS u,
             string_split(t, '/')[len(string_split(t, '/')) - 1] AS product_key
      FROM (SELECT *, regexp_replace(uri, '/+$', '') AS t FROM page_views) WHERE suffix(t, 'direct.htm') AND contains(t, '/')),
m AS (SELECT click, product_key, term, row_number() OVER (PARTITION BY click ORDER BY q.event_ts DESC NULLS LAST, term) AS place
      FROM c LEFT JOIN q ON q.u = c.u AND q.day = c.day AND q.event_ts < c.event_ts)
SELECT term, count(*) AS n_clicks, count(DISTINCT product_key) AS n_products FROM m WHERE place = 1 GROUP BY term
