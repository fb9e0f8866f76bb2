WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), batches AS (
    SELECT batch_start_scn, least(batch_start_scn + 100000, high) AS batch_end_scn
    FROM (SELECT unnest(range(0, high + 1, 100001)) AS batch_start_scn, high FROM mark)
)
SELECT batch_start_scn, batch_end_scn, alert_id, scn
FROM batches JOIN alerts ON scn BETWEEN batch_start_scn AND batch_end_scn
