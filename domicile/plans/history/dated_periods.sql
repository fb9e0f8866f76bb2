WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
)
SELECT * FROM periods
