WITH numbered AS (
    SELECT *, row_number() OVER w AS version_no
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY record_start_ts NULLS FIRST, record_end_ts NULLS FIRST,
                 street_address_1 NULLS FIRST, street_address_2 NULLS FIRST,
                 street_city_name NULLS FIRST, street_state_code NULLS FIRST,
                 street_state_name NULLS FIRST, street_postal_code NULLS FIRST,
                 street_country_code NULLS FIRST, street_country_name NULLS FIRST,
                 mailing_address_1 NULLS FIRST, mailing_address_2 NULLS FIRST,
                 mailing_city_name NULLS FIRST, mailing_state_code NULLS FIRST,
                 mailing_state_name NULLS FIRST, mailing_postal_code NULLS FIRST,
                 mailing_country_code NULLS FIRST, mailing_country_name NULLS FIRST,
                 residence_country_code NULLS FIRST, residence_country_name NULLS FIRST
    )
), fields AS (
    SELECT *
    FROM numbered
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(street|mailing|residence)_')))
)
SELECT customer_id, later.record_start_ts AS changed_ts, column_name,
       earlier.value AS old_value, later.value AS new_value,
       CASE WHEN old_value IS NULL THEN 'set'
            WHEN new_value IS NULL THEN 'cleared'
            ELSE 'changed' END AS change_kind
FROM fields AS later
JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM fields) AS earlier
    USING (customer_id, column_name, version_no)
WHERE later.value IS DISTINCT FROM earlier.value
