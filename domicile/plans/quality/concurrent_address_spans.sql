-- The set of addresses can change only where a period starts or has just ended.
WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
), usable AS (
    SELECT customer_id, trim(lower(address1), ' ') AS address,
           address_start_date AS first_day, address_end_date AS last_day
    FROM periods
    WHERE customer_id IS NOT NULL AND first_day <= last_day AND address <> ''
), turning_days AS (
    SELECT customer_id, first_day AS day FROM usable
    UNION
    SELECT customer_id, last_day + 1 FROM usable
), counted AS (
    SELECT turning_days.*, count(DISTINCT address) AS addresses
    FROM turning_days LEFT JOIN usable
        ON turning_days.customer_id = usable.customer_id AND day BETWEEN first_day AND last_day
    GROUP BY ALL
), stretches AS (
    SELECT *, lead(day) OVER w - 1 AS until, count_if(addresses < 2) OVER w AS span
    FROM counted
    WINDOW w AS (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, min(day) AS span_start, max(until) AS span_end, max(addresses) AS peak_addresses
FROM stretches
WHERE addresses >= 2
GROUP BY customer_id, span
