WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), latest_alerts AS (
    SELECT *
    FROM alerts
    WHERE scn BETWEEN 0 AND (SELECT high FROM mark)
    QUALIFY row_number() OVER (PARTITION BY common_key_column ORDER BY scn DESC, alert_id DESC) = 1
), latest_cases AS (
    SELECT *
    FROM cases
    WHERE scn BETWEEN 0 AND (SELECT high FROM mark)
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
       scn,
       if(common_key_column IS NULL, processed_scn, (SELECT high FROM mark)) AS processed_scn,
       if(common_key_column IS NULL, 'kept', 'updated') AS action
FROM sync_target LEFT JOIN winners ON key_col = common_key_column
UNION ALL
SELECT *, (SELECT high FROM mark), 'inserted'
FROM winners ANTI JOIN sync_target ON key_col = common_key_column
