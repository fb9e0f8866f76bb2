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
), targets AS (
    SELECT key_col, count(*) AS copies,
           first(processed_scn ORDER BY processed_scn NULLS FIRST) AS processed_scn
    FROM sync_target
    WHERE key_col IS NOT NULL
    GROUP BY key_col
)
SELECT coalesce(key_col, common_key_column) AS key_col, source_scn,
       coalesce(copies, 0) AS target_rows, processed_scn,
       CASE WHEN copies IS NULL THEN 'missing'
            WHEN source_scn IS NULL THEN 'orphan'
            WHEN processed_scn IS NULL OR processed_scn < source_scn THEN 'stale'
            ELSE 'current' END AS status
FROM targets FULL JOIN winners ON key_col = common_key_column
