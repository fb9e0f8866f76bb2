WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
)
SELECT *,
       lag(address1) OVER w AS prev_address1,
       lag(address2) OVER w AS prev_address2,
       lag(area) OVER w AS prev_area,
       lag(pincode) OVER w AS prev_pincode,
       lag(state_code) OVER w AS prev_state_code,
       lag(state_name) OVER w AS prev_state_name,
       lag(country_code) OVER w AS prev_country_code,
       lag(country_name) OVER w AS prev_country_name,
       lag(address_start_date) OVER w AS prev_address_start_date,
       lag(address_end_date) OVER w AS prev_address_end_date
FROM periods
WINDOW w AS (
    PARTITION BY customer_id
    ORDER BY address_start_date NULLS FIRST, address_end_date NULLS FIRST, address1 NULLS FIRST,
             address2 NULLS FIRST, area NULLS FIRST, pincode NULLS FIRST, state_code NULLS FIRST,
             state_name NULLS FIRST, country_code NULLS FIRST, country_name NULLS FIRST
)
