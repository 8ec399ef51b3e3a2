WITH c AS (SELECT app_schema, upper(parameter) AS parameter, value, chg_date, description FROM param_changes
           WHERE app_schema = 'APP000_03' AND upper(parameter) = 'LOG_LEVEL'),
last AS (SELECT value FROM c ORDER BY chg_date DESC, value DESC NULLS LAST, description DESC NULLS LAST LIMIT 1)
SELECT e.event_id, coalesce((SELECT value FROM last), '1') AS value FROM session_events e
