WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), batches AS (
    SELECT batch_start_scn, least(batch_start_scn + 100000, high) AS batch_end_scn
    FROM (SELECT unnest(range(0, high + 1, 100001)) AS batch_start_scn, high FROM mark)
), attempts AS (
    SELECT DISTINCT * FROM batch_audit WHERE object_name = 'ALERTS'
), due AS (
    SELECT *,
           (SELECT count(*) FROM attempts
            WHERE attempts.batch_start_scn = batches.batch_start_scn) AS earlier_attempts
    FROM batches
    WHERE NOT EXISTS (
        FROM attempts
        WHERE status IN ('SUCCESS', 'EMPTY')
            AND attempts.batch_start_scn <= batches.batch_start_scn
            AND attempts.batch_end_scn >= batches.batch_end_scn
    )
)
SELECT batch_start_scn, batch_end_scn, earlier_attempts, count(scn) AS row_count,
       sum(original_column_alert::BIGINT * 2)::BIGINT AS processed_sum,
       if(count(scn) = 0, 'EMPTY', 'SUCCESS') AS status
FROM due LEFT JOIN alerts ON scn BETWEEN batch_start_scn AND batch_end_scn
GROUP BY ALL
