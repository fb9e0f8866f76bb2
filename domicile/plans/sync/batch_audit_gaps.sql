-- A gap starts at 0 or just past a finished batch, and runs up to the next finished batch.
WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), finished AS (
    SELECT object_name AS name, batch_start_scn, batch_end_scn
    FROM batch_audit
    WHERE object_name IN ('ALERTS', 'CASES') AND status IN ('SUCCESS', 'EMPTY')
        AND batch_start_scn <= batch_end_scn
), candidates(object_name, gap_start_scn) AS (
    SELECT name, batch_end_scn + 1 FROM finished
    UNION
    VALUES ('ALERTS', 0), ('CASES', 0)
), gaps AS (
    SELECT object_name, gap_start_scn,
           least(high, (
               SELECT min(batch_start_scn) - 1 FROM finished
               WHERE name = object_name AND batch_start_scn > gap_start_scn
           )) AS gap_end_scn
    FROM candidates, mark
    WHERE gap_start_scn BETWEEN 0 AND high AND NOT EXISTS (
        FROM finished
        WHERE name = object_name AND gap_start_scn BETWEEN batch_start_scn AND batch_end_scn
    )
), images AS (
    SELECT 'ALERTS' AS object_name, alert_id AS record_id, scn, common_key_column FROM alerts
    UNION ALL
    SELECT 'CASES', case_id, scn, common_key_column FROM cases
)
SELECT gaps.*, count(scn) AS waiting_rows, count(DISTINCT common_key_column) AS waiting_keys
FROM gaps LEFT JOIN images
    ON gaps.object_name = images.object_name AND scn BETWEEN gap_start_scn AND gap_end_scn
GROUP BY ALL
