SELECT * FROM page_views
WHERE event_ts >= TIMESTAMPTZ '2015-02-28 00:00:00+07:00' AND event_ts < TIMESTAMPTZ '2015-03-01 00:00:00+07:00'
