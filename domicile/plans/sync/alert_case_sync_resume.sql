WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), batches AS (
    SELECT batch_start_scn, least(batch_start_scn + 100000, high) AS batch_end_scn
    FROM (SELECT unnest(range(0, high, 100000)) AS batch_start_scn, high FROM mark)
    WHERE batch_end_scn > (SELECT coalesce(max(processed_scn), -1) FROM sync_target)
), pairs AS (
    SELECT batch_start_scn, common_key_column,
           alert_id, alerts.scn AS alert_scn, case_id, cases.scn AS case_scn,
           original_column_alert::BIGINT * 2 AS processed_column_alert,
           original_column_case::BIGINT + 10 AS processed_column_case
    FROM (FROM batches JOIN alerts ON scn BETWEEN batch_start_scn AND batch_end_scn) AS alerts
    JOIN (FROM batches JOIN cases ON scn BETWEEN batch_start_scn AND batch_end_scn) AS cases
        USING (batch_start_scn, common_key_column)
), winners AS (
    SELECT *
    FROM pairs
    QUALIFY row_number() OVER (
        PARTITION BY common_key_column
        ORDER BY batch_start_scn DESC, alert_scn DESC, case_scn DESC, alert_id DESC, case_id DESC
    ) = 1
)
SELECT key_col,
       if(common_key_column IS NULL, column1, processed_column_alert) AS column1,
       if(common_key_column IS NULL, column2, processed_column_case) AS column2,
       scn,
       coalesce(
           (SELECT max(batch_end_scn) FROM batches
            WHERE scn BETWEEN batch_start_scn AND batch_end_scn),
           processed_scn
       ) AS processed_scn
FROM sync_target LEFT JOIN winners ON key_col = common_key_column
