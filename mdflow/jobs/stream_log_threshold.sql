SELECT event_id, ts AS log_dt, user_id,
  CASE event_type WHEN 'error' THEN 2 WHEN 'view' THEN 0 ELSE 1 END AS level, event_type AS log_msg,
  TIMESTAMP '2024-01-31 00:00:00' AS run_dt, 'mdflow.streaming.jobs' AS module
FROM events WHERE CASE event_type WHEN 'error' THEN 2 WHEN 'view' THEN 0 ELSE 1 END >= 1
