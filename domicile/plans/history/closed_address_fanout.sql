WITH types(party, address_type_code, address_type) AS (
    VALUES ('INDIVIDUAL', 'HOM', 'Home'),
           ('ORGANIZATION', 'ROA', 'Registered office address'),
           ('INDIVIDUAL', 'COM', 'Communication Address'),
           ('ORGANIZATION', 'COM', 'Communication Address')
), typed AS (
    SELECT *, if(address_type_code = 'COM', mailing_address_1, street_address_1) AS line
    FROM party_versions JOIN types ON party = upper(customer_type_desc)
    WHERE line IS NOT NULL
)
SELECT customer_id, address_type_code, address_type, line AS address_line_1_text,
       record_start_ts, record_end_ts
FROM typed JOIN party_addresses ON customer_id = party_entity_number
WHERE record_end_ts <> TIMESTAMP '5999-01-01'
