WITH l AS (SELECT *, epoch_us(event_ts) + CAST(25200000000 AS BIGINT) AS lus FROM page_views),
t AS (SELECT *, make_timestamp(lus) AS lt FROM l)
SELECT CAST(year(lt) * 100 + month(lt) AS INT) AS year_month, event_ts, uri, user_id, logged_ts,
       format('{}-{}-{} {}:{}:{}+0700', year(lt), month(lt), day(lt), hour(lt), minute(lt), CAST(floor(second(lt)) AS INT)) AS local_time
FROM t
