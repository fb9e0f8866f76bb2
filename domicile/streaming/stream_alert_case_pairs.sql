WITH raised AS (
    SELECT DISTINCT alert_id, scn AS alert_scn, common_key_column, changed_ts AS raised_ts
    FROM alerts
    WHERE alert_status = 'NEW' AND changed_ts IS NOT NULL
), opened AS (
    SELECT DISTINCT case_id, scn AS case_scn, common_key_column AS case_key, changed_ts AS opened_ts
    FROM cases
    WHERE case_status = 'OPENED'
)
SELECT raised.*, case_id, case_scn, opened_ts
FROM raised LEFT JOIN opened
    ON common_key_column = case_key
    AND opened_ts BETWEEN raised_ts AND raised_ts + INTERVAL 72 HOURS
