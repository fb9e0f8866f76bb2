WITH offices AS (
    SELECT customer_id, street_address_1
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_end_ts = TIMESTAMP '5999-01-01'
        AND upper(customer_type_desc) = 'ORGANIZATION'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY record_start_ts DESC, street_address_1 DESC
    ) = 1
), register AS (
    SELECT *
    FROM party_addresses
    WHERE address_end_date IS NULL OR address_end_date = TIMESTAMP '5999-01-01'
)
SELECT customer_id, street_address_1, count(party_entity_number) AS register_rows,
       CASE WHEN register_rows = 0 THEN 'not_registered'
            WHEN street_address_1 IS NULL THEN 'no_street'
            WHEN bool_or(address_line_1_text = street_address_1) THEN 'exact'
            WHEN bool_or(
                regexp_extract_all(lower(address_line_1_text), '[\pL\p{Nd}]')
                = regexp_extract_all(lower(street_address_1), '[\pL\p{Nd}]')
            ) THEN 'equivalent'
            ELSE 'different' END AS status
FROM offices LEFT JOIN register ON customer_id = party_entity_number
GROUP BY customer_id, street_address_1
