WITH images AS (
    SELECT 'ALERTS' AS object_name, alert_id AS record_id, scn, common_key_column FROM alerts
    UNION ALL
    SELECT 'CASES', case_id, scn, common_key_column FROM cases
)
SELECT object_name, scn // 100001 * 100001 AS batch_start_scn,
       batch_start_scn + 100000 AS batch_end_scn, count(*) AS row_count,
       count(DISTINCT (record_id, scn)) AS image_count,
       count(DISTINCT (record_id, scn)) FILTER (common_key_column IS NULL) AS keyless_count,
       min(scn) AS min_scn, max(scn) AS max_scn
FROM images
WHERE scn >= 0
GROUP BY object_name, batch_start_scn
