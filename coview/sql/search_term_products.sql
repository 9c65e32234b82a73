WITH $views, $search,
q AS (SELECT try_cast(user_id AS BIGINT) AS user_id, event_ts, term,
             CAST((event_ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS day
      FROM sr WHERE term <> '' AND regexp_matches(user_id, '^[+-]?[0-9]+$')),
w AS (SELECT *, CAST((event_ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS day FROM pvv),
f AS (SELECT term, item_id, count(DISTINCT q.user_id) AS n_users
      FROM q JOIN w ON q.user_id = w.user_id AND q.day = w.day AND w.event_ts > q.event_ts GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY n_users DESC, item_id) AS place FROM f)
SELECT term, CAST(place - 1 AS INT) AS pos, item_id, n_users FROM o WHERE place <= 10
