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
), grouped(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM party_versions WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM grouped AS changed
    JOIN links ON changed.customer_id = a
    JOIN recurring.grouped AS known ON known.customer_id = b
    WHERE changed.group_id < known.group_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
