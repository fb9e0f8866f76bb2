SELECT alert_id, scn, changed_ts, lag(scn) OVER w AS previous_scn,
       lag(alert_status) OVER w AS old_status, alert_status AS new_status
FROM (SELECT DISTINCT * FROM alerts)
WINDOW w AS (PARTITION BY alert_id ORDER BY scn)
QUALIFY previous_scn IS NOT NULL AND old_status IS DISTINCT FROM new_status
