WITH images AS (
    SELECT true AS is_alert, alert_id AS id, scn, common_key_column, alert_status AS status, changed_ts
    FROM alerts
    UNION ALL
    SELECT false, case_id, scn, common_key_column, case_status, changed_ts FROM cases
), records AS (
    SELECT *, first_value(changed_ts) OVER (PARTITION BY is_alert, id ORDER BY scn) AS first_ts
    FROM images
    WHERE scn BETWEEN 0 AND (SELECT max(current_scn) FROM scn_marks)
    QUALIFY row_number() OVER (PARTITION BY is_alert, id ORDER BY scn DESC) = 1
)
SELECT common_key_column,
       count(*) FILTER (is_alert) AS alert_count,
       count(*) FILTER (NOT is_alert) AS case_count,
       count(*) FILTER (is_alert AND status = 'ESCALATED') AS escalated_alerts,
       min(first_ts) FILTER (is_alert) AS raised_ts,
       min(first_ts) FILTER (NOT is_alert) AS opened_ts,
       CASE WHEN case_count = 0 THEN 'no_case'
            WHEN bool_or(NOT is_alert AND coalesce(status, '') NOT IN ('CLOSED', 'REPORTED')) THEN 'open'
            WHEN bool_or(NOT is_alert AND status = 'REPORTED') THEN 'reported'
            ELSE 'closed' END AS outcome,
       CASE WHEN outcome IN ('reported', 'closed') THEN max(changed_ts) FILTER (NOT is_alert) END
           AS finished_ts,
       (finished_ts::DATE - raised_ts::DATE)::INT AS turnaround_days
FROM records
WHERE common_key_column IS NOT NULL
GROUP BY common_key_column
