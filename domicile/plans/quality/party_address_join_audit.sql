WITH versions AS (
    SELECT customer_id, count(*) AS copies FROM party_versions GROUP BY ALL
), register AS (
    SELECT party_entity_number, count(*) AS copies FROM party_addresses GROUP BY ALL
)
SELECT coalesce(customer_id, party_entity_number) AS party_key,
       coalesce(versions.copies, 0) AS version_rows,
       coalesce(register.copies, 0) AS address_rows,
       if(party_key IS NULL, 0, version_rows * address_rows) AS joined_rows,
       CASE WHEN party_key IS NULL THEN 'null_key'
            WHEN address_rows = 0 THEN 'no_address'
            WHEN version_rows = 0 THEN 'no_customer'
            WHEN address_rows > 1 THEN 'multiplied' END AS finding
FROM versions FULL JOIN register ON customer_id IS NOT DISTINCT FROM party_entity_number
WHERE finding IS NOT NULL
