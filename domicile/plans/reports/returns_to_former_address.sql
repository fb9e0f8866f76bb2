WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
), lined AS (
    SELECT customer_id, address_start_date AS day, trim(lower(address1), ' ') AS address_line,
           pincode
    FROM periods
    WHERE customer_id IS NOT NULL AND day IS NOT NULL AND address_line <> '' AND pincode IS NOT NULL
), arrivals AS (
    SELECT *
    FROM lined
    WINDOW w AS (PARTITION BY customer_id ORDER BY day, address_line, pincode)
    QUALIFY [address_line, pincode] IS DISTINCT FROM lag([address_line, pincode]) OVER w
), stays AS (
    SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day, address_line, pincode) AS until
    FROM arrivals
)
SELECT customer_id, address_line, pincode, row_number() OVER visits AS visit_no,
       lag(until) OVER visits AS left_date, day AS return_date, day - left_date AS days_away
FROM stays
WINDOW visits AS (PARTITION BY customer_id, address_line, pincode ORDER BY day)
QUALIFY visit_no > 1
