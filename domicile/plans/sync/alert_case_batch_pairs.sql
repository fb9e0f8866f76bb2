WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), batches AS (
    SELECT batch_start_scn, least(batch_start_scn + 100000, high) AS batch_end_scn
    FROM (SELECT unnest(range(0, high, 100000)) AS batch_start_scn, high FROM mark)
), pairs AS (
    SELECT batch_start_scn, common_key_column,
           alert_id, alerts.scn AS alert_scn, case_id, cases.scn AS case_scn,
           original_column_alert::BIGINT * 2 AS processed_column_alert,
           original_column_case::BIGINT + 10 AS processed_column_case
    FROM (FROM batches JOIN alerts ON scn BETWEEN batch_start_scn AND batch_end_scn) AS alerts
    JOIN (FROM batches JOIN cases ON scn BETWEEN batch_start_scn AND batch_end_scn) AS cases
        USING (batch_start_scn, common_key_column)
)
SELECT * FROM pairs
