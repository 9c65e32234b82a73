WITH $views
SELECT CAST(year(make_timestamp(epoch_us(event_ts) + 25200000000)) * 100
            + month(make_timestamp(epoch_us(event_ts) + 25200000000)) AS INT) AS year_month,
       item_id, count(*) AS n_views, count(DISTINCT user_id) AS n_viewers
FROM pvv GROUP BY 1, 2
