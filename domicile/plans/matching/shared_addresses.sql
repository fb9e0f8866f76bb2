WITH placed AS (
    SELECT *, upper(street_country_code) AS country_code, street_postal_code AS postal_code,
           trim(regexp_replace(lower(street_address_1), '[[:space:]]+', ' ', 'g'), ' ') AS line
    FROM party_versions
    WHERE customer_id IS NOT NULL AND country_code IS NOT NULL AND postal_code IS NOT NULL
        AND line <> ''
)
SELECT country_code, postal_code, line AS address_line,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id)
           FILTER (upper(customer_type_desc) = 'ORGANIZATION') AS organization_count,
       min(customer_id) AS first_customer_id
FROM placed
WHERE record_end_ts = TIMESTAMP '5999-01-01'
GROUP BY ALL
HAVING customer_count > 1
