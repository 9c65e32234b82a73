SELECT count(*) AS n_hits FROM page_views
WHERE uri = 'http://compare.example/lumexa-dien-ghe-ep-ti-sofa-may-cham-kinh/74177219860905550/direct.htm'
  AND event_ts > TIMESTAMPTZ '2015-03-01 00:00:00+07:00' AND event_ts < TIMESTAMPTZ '2015-03-31 23:59:59+07:00'
