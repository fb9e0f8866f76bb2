WITH lines AS (
    SELECT customer_id, record_start_ts AS changed_ts, trim(lower(street_address_1), ' ') AS line
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL AND line <> ''
), changes AS (
    SELECT DISTINCT customer_id, changed_ts
    FROM lines
    QUALIFY line <> lag(line) OVER (PARTITION BY customer_id ORDER BY changed_ts, line)
), raised AS (
    SELECT customer_id, changed_ts AS raised_ts,
           bool_or(alert_status = 'ESCALATED') OVER (PARTITION BY alert_id) AS escalated
    FROM alerts
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY scn) = 1
)
SELECT customer_id, changed_ts, count(*) AS alert_count,
       count(*) FILTER (escalated) AS escalated_count, min(raised_ts) AS first_alert_ts
FROM changes JOIN raised USING (customer_id)
WHERE raised_ts >= changed_ts AND raised_ts < changed_ts + INTERVAL 30 DAYS
GROUP BY ALL
