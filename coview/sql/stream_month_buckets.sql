SELECT CAST(year(make_timestamp(epoch_us(event_ts) + CAST(25200000000 AS BIGINT))) * 100
            + month(make_timestamp(epoch_us(event_ts) + CAST(25200000000 AS BIGINT))) AS INT) AS year_month,
       event_ts, uri, user_id, logged_ts
FROM page_views
