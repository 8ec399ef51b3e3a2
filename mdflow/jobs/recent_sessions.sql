SELECT event_id, event_kind, session_id, db_user, event_ts FROM session_events
WHERE event_ts >= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 30 DAY
