WITH images AS (
    SELECT DISTINCT * FROM alerts
), states AS (
    SELECT *
    FROM cases
    QUALIFY row_number() OVER (PARTITION BY common_key_column, scn ORDER BY case_id DESC) = 1
)
SELECT alert_id, images.scn AS alert_scn, images.common_key_column,
       original_column_alert::BIGINT * 2 AS processed_column_alert,
       case_id, states.scn AS case_scn, case_status,
       original_column_case::BIGINT + 10 AS processed_column_case
FROM images ASOF LEFT JOIN states
    ON images.common_key_column = states.common_key_column AND images.scn >= states.scn
