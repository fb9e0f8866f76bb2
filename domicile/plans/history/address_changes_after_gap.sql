WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
)
SELECT * EXCLUDE (address2)
FROM periods
WINDOW w AS (
    PARTITION BY customer_id
    ORDER BY address_start_date NULLS FIRST, address_end_date NULLS FIRST, address1 NULLS FIRST,
             area NULLS FIRST, pincode NULLS FIRST, state_code NULLS FIRST,
             state_name NULLS FIRST, country_code NULLS FIRST, country_name NULLS FIRST
)
QUALIFY address_start_date > coalesce(lag(address_end_date) OVER w + 1, DATE '1970-01-01') AND (
    address1 <> lag(address1) OVER w
    OR area <> lag(area) OVER w
    OR pincode <> lag(pincode) OVER w
    OR state_code <> lag(state_code) OVER w
    OR state_name <> lag(state_name) OVER w
    OR country_code <> lag(country_code) OVER w
    OR country_name <> lag(country_name) OVER w
)
