WITH placed AS (
    SELECT *, upper(street_country_code) AS country_code, street_postal_code AS postal_code,
           trim(regexp_replace(lower(street_address_1), '[[:space:]]+', ' ', 'g'), ' ') AS line
    FROM party_versions
    WHERE customer_id IS NOT NULL AND country_code IS NOT NULL AND postal_code IS NOT NULL
        AND line <> ''
), moves AS (
    SELECT customer_id, record_start_ts::DATE AS move_date,
           lag(country_code) OVER w AS from_country_code,
           lag(postal_code) OVER w AS from_postal_code,
           lag(line) OVER w AS from_address_line,
           country_code AS to_country_code, postal_code AS to_postal_code, line AS to_address_line
    FROM placed
    WHERE record_start_ts IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY record_start_ts, country_code, postal_code, line)
    QUALIFY from_country_code <> country_code
        OR from_postal_code <> postal_code
        OR from_address_line <> line
)
SELECT * EXCLUDE (customer_id),
       count(DISTINCT customer_id) AS customer_count, min(customer_id) AS first_customer_id
FROM moves
GROUP BY ALL
HAVING customer_count > 1
