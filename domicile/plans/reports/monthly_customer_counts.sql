WITH months AS (
    SELECT month::DATE AS month_start
    FROM generate_series(DATE '2017-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS series(month)
)
SELECT month_start,
       upper(coalesce(street_country_code, mailing_country_code, 'UNKNOWN')) AS country_code,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id)
           FILTER (upper(customer_type_desc) = 'ORGANIZATION') AS organization_count
FROM party_versions JOIN months
    ON record_start_ts <= month_start AND (record_end_ts > month_start OR record_end_ts IS NULL)
WHERE customer_id IS NOT NULL
GROUP BY ALL
