WITH periods AS (
    SELECT *,
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS end_date
    FROM address_periods
), findings AS (
    SELECT customer_id, address1, address_start_date, address_end_date,
           unnest([
               CASE WHEN customer_id IS NULL THEN 'no_customer' END,
               CASE WHEN coalesce(trim(address1, ' '), '') = '' THEN 'no_address' END,
               CASE WHEN start_date IS NULL THEN 'bad_start' END,
               CASE WHEN address_end_date IS NOT NULL AND end_date IS NULL THEN 'bad_end' END,
               CASE WHEN end_date < start_date THEN 'reversed' END
           ]) AS rule_name
    FROM periods
)
SELECT * FROM findings WHERE rule_name IS NOT NULL
