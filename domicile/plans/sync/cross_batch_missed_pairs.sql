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
), met AS (
    SELECT common_key_column, count(DISTINCT (alert_id, alert_scn, case_id, case_scn)) AS found
    FROM pairs
    GROUP BY ALL
), alert_counts AS (
    SELECT common_key_column, count(DISTINCT (alert_id, scn)) AS alert_images
    FROM alerts
    WHERE scn BETWEEN 0 AND (SELECT high FROM mark)
    GROUP BY ALL
), case_counts AS (
    SELECT common_key_column, count(DISTINCT (case_id, scn)) AS case_images
    FROM cases
    WHERE scn BETWEEN 0 AND (SELECT high FROM mark)
    GROUP BY ALL
)
SELECT common_key_column, alert_images * case_images AS total_pairs,
       coalesce(found, 0) AS met_pairs, total_pairs - met_pairs AS missed_pairs,
       met_pairs = 0 AS never_synced
FROM alert_counts
JOIN case_counts USING (common_key_column)
LEFT JOIN met USING (common_key_column)
WHERE missed_pairs > 0
