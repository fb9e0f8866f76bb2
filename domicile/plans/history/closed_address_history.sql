WITH classified AS (
    SELECT *, upper(customer_type_desc) AS party,
           CASE
               WHEN party = 'INDIVIDUAL' AND street_address_1 IS NOT NULL THEN 'HOM'
               WHEN party = 'ORGANIZATION' AND street_address_1 IS NOT NULL THEN 'ROA'
               WHEN mailing_address_1 IS NOT NULL THEN 'COM'
           END AS address_type_code,
           CASE address_type_code
               WHEN 'HOM' THEN 'Home'
               WHEN 'ROA' THEN 'Registered office address'
               WHEN 'COM' THEN 'Communication Address'
           END AS address_type,
           CASE WHEN address_type_code IN ('HOM', 'ROA') THEN street_address_1
                WHEN address_type_code = 'COM' THEN mailing_address_1 END AS line
    FROM party_versions
), entries AS (
    SELECT customer_id, row_number() OVER w AS entry_no,
           {
               'address_type_code': address_type_code, 'address_type': address_type,
               'address_line_1_text': line,
               'address_start_date': record_start_ts, 'address_end_date': record_end_ts
           } AS entry
    FROM classified JOIN party_addresses ON customer_id = party_entity_number
    WHERE record_end_ts <> TIMESTAMP '5999-01-01'
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY record_start_ts NULLS FIRST, address_type_code NULLS FIRST, line NULLS FIRST,
                 record_end_ts NULLS FIRST
    )
)
SELECT customer_id, list(entry ORDER BY entry_no) AS address_history
FROM entries
GROUP BY customer_id
