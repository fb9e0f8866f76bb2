WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
), lined AS (
    SELECT customer_id, address_start_date AS day, trim(lower(address1), ' ') AS address_line
    FROM periods
    WHERE customer_id IS NOT NULL AND day IS NOT NULL AND address_line <> ''
), move_days AS (
    SELECT DISTINCT customer_id, day
    FROM lined
    WINDOW w AS (PARTITION BY customer_id ORDER BY day, address_line)
    QUALIFY address_line <> lag(address_line) OVER w
), counted AS (
    SELECT customer_id, today.day, count(*) AS moves
    FROM move_days AS today JOIN move_days AS earlier USING (customer_id)
    WHERE earlier.day BETWEEN today.day - 364 AND today.day
    GROUP BY ALL
)
SELECT customer_id, max(moves) AS peak_moves, first(day ORDER BY moves DESC, day) AS peak_date,
       count(*) AS total_moves
FROM counted
GROUP BY customer_id
HAVING peak_moves >= 3
