WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), done AS (
    SELECT coalesce(max(processed_scn) + 1, 0) AS low FROM sync_target
), images AS (
    SELECT 'ALERTS' AS object_name, alert_id AS record_id, scn, common_key_column,
           original_column_alert::BIGINT * 2 AS processed_value
    FROM alerts
    UNION
    SELECT 'CASES', case_id, scn, common_key_column, original_column_case::BIGINT + 10 FROM cases
)
SELECT images.*, (scn - low) // 100001 AS batch_no
FROM images, mark, done
WHERE scn BETWEEN low AND high
