WITH $search
SELECT event_ts, user_id, term FROM sr
