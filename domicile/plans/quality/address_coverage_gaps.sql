-- A gap starts on the day after a period if no period covers that day.
WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
), usable AS (
    SELECT DISTINCT customer_id, address_start_date AS first_day, address_end_date AS last_day
    FROM periods
    WHERE first_day <= last_day
), days_after AS (
    SELECT DISTINCT customer_id, last_day + 1 AS gap_start FROM usable
)
SELECT customer_id, gap_start, min(first_day) - 1 AS gap_end, min(first_day) - gap_start AS gap_days
FROM days_after JOIN usable USING (customer_id)
WHERE last_day >= gap_start
GROUP BY customer_id, gap_start
HAVING min(first_day) > gap_start
