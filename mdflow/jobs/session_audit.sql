WITH e AS (SELECT DISTINCT ON (event_id) * FROM session_events WHERE db_user NOT IN ('SYS', 'SYSTEM', 'DBSNMP')),
lo AS (SELECT * FROM e WHERE event_kind = 'LOGON'),
offs AS (
  SELECT o.session_id, o.db_user, o.os_user, o.event_ts,
    (SELECT max(l.event_ts) FROM lo l WHERE l.session_id = o.session_id AND l.db_user = o.db_user
       AND l.os_user IS NOT DISTINCT FROM o.os_user AND l.event_ts <= o.event_ts) AS target
  FROM e o WHERE o.event_kind = 'LOGOFF'),
cl AS (SELECT session_id, db_user, os_user, target, max(event_ts) AS logoff_ts FROM offs
       WHERE target IS NOT NULL GROUP BY session_id, db_user, os_user, target)
SELECT l.event_id, l.session_id, l.db_user, l.os_user, l.event_ts AS logon_ts, cl.logoff_ts,
  l.host, l.ip_address, l.terminal, l.module
FROM lo l LEFT JOIN cl ON cl.session_id = l.session_id AND cl.db_user = l.db_user
  AND cl.os_user IS NOT DISTINCT FROM l.os_user AND cl.target = l.event_ts
