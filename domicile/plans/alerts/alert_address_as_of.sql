WITH raised AS (
    SELECT alert_id, customer_id, changed_ts AS raised_ts
    FROM alerts
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY scn) = 1
), versions AS (
    SELECT *
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, record_start_ts
        ORDER BY record_end_ts DESC, street_address_1 DESC, street_country_code DESC,
                 mailing_address_1 DESC
    ) = 1
)
SELECT raised.*, record_start_ts, street_address_1, street_country_code, mailing_address_1,
       if(record_start_ts IS NULL, NULL, coalesce(record_end_ts > raised_ts, true)) AS in_force
FROM raised ASOF LEFT JOIN versions
    ON raised.customer_id = versions.customer_id AND raised_ts >= record_start_ts
