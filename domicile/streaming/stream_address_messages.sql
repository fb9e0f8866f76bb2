WITH types(party, kind, address_type_code, address_type) AS (
    VALUES ('INDIVIDUAL', 'street_address', 'HOM', 'Home'),
           ('ORGANIZATION', 'street_address', 'ROA', 'Registered office address'),
           ('INDIVIDUAL', 'mail_address', 'COM', 'Communication Address'),
           ('ORGANIZATION', 'mail_address', 'COM', 'Communication Address')
)
SELECT notice_id, customer_id,
       CASE WHEN party_entity_number IS NULL THEN 'unknown_party'
            WHEN address_type_code IS NULL THEN 'unclassified'
            WHEN address_line IS NULL OR effective_ts IS NULL THEN 'incomplete'
            ELSE 'published' END AS status,
       CASE WHEN status = 'published' THEN to_json(struct_pack(
           customer_id, address_type_code, address_type, "Address_Line_1_text" := address_line,
           address_start_date := strftime(effective_ts, '%Y-%m-%d %H:%M:%S')
       ))::VARCHAR END AS message
FROM (SELECT DISTINCT * FROM address_notices)
LEFT JOIN (SELECT DISTINCT party_entity_number FROM party_addresses)
    ON customer_id = party_entity_number
LEFT JOIN types ON party = upper(party_type) AND kind = address_kind
