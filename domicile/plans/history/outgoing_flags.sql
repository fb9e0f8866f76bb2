WITH types(party, address_type_code, address_type) AS (
    VALUES ('INDIVIDUAL', 'HOM', 'Home'),
           ('ORGANIZATION', 'ROA', 'Registered office address'),
           ('INDIVIDUAL', 'COM', 'Communication Address'),
           ('ORGANIZATION', 'COM', 'Communication Address')
), typed AS (
    SELECT *, if(address_type_code = 'COM', mailing_address_1, street_address_1) AS line
    FROM party_versions JOIN types ON party = upper(customer_type_desc)
    WHERE line IS NOT NULL
), addresses AS (
    SELECT DISTINCT customer_id, record_start_ts, address_type_code, address_type,
           line AS address_line_1_text
    FROM typed
)
SELECT *, lead(address_line_1_text) OVER w <> address_line_1_text AS is_outgoing
FROM addresses
WINDOW w AS (
    PARTITION BY customer_id, address_type_code
    ORDER BY record_start_ts NULLS FIRST, address_line_1_text NULLS FIRST
)
