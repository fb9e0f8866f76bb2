WITH RECURSIVE placed AS (
    SELECT *, upper(street_country_code) AS country_code, street_postal_code AS postal_code,
           trim(regexp_replace(lower(street_address_1), '[[:space:]]+', ' ', 'g'), ' ') AS line
    FROM party_versions
    WHERE customer_id IS NOT NULL AND country_code IS NOT NULL AND postal_code IS NOT NULL
        AND line <> ''
), residences AS (
    SELECT DISTINCT customer_id, country_code, postal_code, line FROM placed
), links AS (
    SELECT DISTINCT one.customer_id AS a, other.customer_id AS b
    FROM residences AS one JOIN residences AS other USING (country_code, postal_code, line)
    WHERE a <> b
), reached(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM alerts SEMI JOIN party_versions USING (customer_id)
    WHERE alert_status = 'ESCALATED'
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links ON customer_id = a
    WHERE b NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached
