WITH types(party, address_type_code, address_type) AS (
    VALUES ('INDIVIDUAL', 'HOM', 'Home'),
           ('ORGANIZATION', 'ROA', 'Registered office address'),
           ('INDIVIDUAL', 'COM', 'Communication Address'),
           ('ORGANIZATION', 'COM', 'Communication Address')
), typed AS (
    SELECT *, if(address_type_code = 'COM', mailing_address_1, street_address_1) AS line
    FROM party_versions JOIN types ON party = upper(customer_type_desc)
    WHERE line IS NOT NULL
), outgoing AS (
    SELECT *
    FROM typed
    WHERE customer_id IS NOT NULL
    WINDOW w AS (
        PARTITION BY customer_id, address_type_code
        ORDER BY record_start_ts NULLS FIRST, line NULLS FIRST
    )
    QUALIFY lead(line) OVER w <> line
), lists AS (
    SELECT customer_id,
           list({
               'address_typecode': address_type_code, 'address_type': address_type,
               'address_line_1_text': line
           } ORDER BY record_start_ts NULLS FIRST, address_type_code, line) AS addresses
    FROM outgoing
    GROUP BY customer_id
)
SELECT * FROM lists
