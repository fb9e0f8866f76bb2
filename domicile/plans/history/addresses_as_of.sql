WITH dates AS (SELECT make_date(year, 1, 1) AS snapshot_date FROM range(2018, 2026) AS years(year))
SELECT snapshot_date, customer_id, record_start_ts,
       street_address_1, street_postal_code, street_country_code, mailing_address_1
FROM party_versions JOIN dates
    ON record_start_ts <= snapshot_date AND (record_end_ts > snapshot_date OR record_end_ts IS NULL)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, customer_id
    ORDER BY record_start_ts DESC, street_address_1 DESC, street_postal_code DESC,
             street_country_code DESC, mailing_address_1 DESC
) = 1
