WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), covered(object_name, low, high) AS (
    SELECT object_name, batch_start_scn, batch_end_scn
    FROM batch_audit
    WHERE object_name IN ('ALERTS', 'CASES') AND status IN ('SUCCESS', 'EMPTY')
        AND batch_start_scn <= batch_end_scn
    UNION ALL
    SELECT name, edge, edge
    FROM (VALUES ('ALERTS'), ('CASES')) objects(name), (SELECT unnest([-1, high + 1]) AS edge FROM mark)
), gaps AS (
    SELECT object_name, one.high + 1 AS low, min(other.low) - 1 AS high
    FROM covered one JOIN covered other USING (object_name)
    WHERE other.high > one.high AND one.high + 1 BETWEEN 0 AND (FROM mark)
    GROUP BY object_name, one.high
), batches AS (
    SELECT object_name, start AS batch_start_scn, least(start + 100000, high) AS batch_end_scn
    FROM (SELECT *, unnest(generate_series(low, high, 100001)) AS start FROM gaps)
), processed(name, scn, value) AS (
    SELECT 'ALERTS', scn, original_column_alert::BIGINT * 2 FROM alerts
    UNION ALL
    SELECT 'CASES', scn, original_column_case::BIGINT + 10 FROM cases
), figures AS (
    SELECT batches.*, count(scn) AS row_count,
           count(*) FILTER (value NOT BETWEEN -2147483648 AND 2147483647) AS unfit,
           sum(value) FILTER (value BETWEEN -2147483648 AND 2147483647)::BIGINT AS processed_sum
    FROM batches
    LEFT JOIN processed ON name = object_name AND scn BETWEEN batch_start_scn AND batch_end_scn
    GROUP BY ALL
)
SELECT object_name, batch_start_scn, batch_end_scn, 1 + (unfit > 0)::INT AS attempt_no,
       CASE WHEN row_count = 0 THEN 'EMPTY' ELSE 'SUCCESS' END AS status,
       row_count, row_count - unfit AS stored_rows, processed_sum
FROM figures
UNION ALL
SELECT object_name, batch_start_scn, batch_end_scn, 1, 'FAILED', row_count, 0, NULL
FROM figures
WHERE unfit > 0
