WITH latest_alerts AS (
    SELECT *
    FROM alerts
    QUALIFY row_number() OVER (PARTITION BY common_key_column ORDER BY scn DESC, alert_id DESC) = 1
), latest_cases AS (
    SELECT *
    FROM cases
    QUALIFY row_number() OVER (PARTITION BY common_key_column ORDER BY scn DESC, case_id DESC) = 1
), winners AS (
    SELECT common_key_column,
           original_column_alert::BIGINT * 2 AS processed_column_alert,
           original_column_case::BIGINT + 10 AS processed_column_case,
           greatest(latest_alerts.scn, latest_cases.scn) AS source_scn
    FROM latest_alerts JOIN latest_cases USING (common_key_column)
)
SELECT key_col,
       if(common_key_column IS NULL, column1, processed_column_alert) AS column1,
       if(common_key_column IS NULL, column2, processed_column_case) AS column2,
       scn, coalesce(source_scn, processed_scn) AS processed_scn
FROM sync_target LEFT JOIN winners ON key_col = common_key_column
