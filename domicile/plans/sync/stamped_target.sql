WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), batches AS (
    SELECT batch_start_scn, least(batch_start_scn + 100000, high) AS batch_end_scn
    FROM (SELECT unnest(range(0, high, 100000)) AS batch_start_scn, high FROM mark)
)
SELECT key_col, column1, column2, scn,
       coalesce(
           (SELECT max(batch_end_scn) FROM batches
            WHERE scn BETWEEN batch_start_scn AND batch_end_scn),
           processed_scn
       ) AS processed_scn
FROM sync_target
