WITH types(party, address_type_code, address_type) AS (
    VALUES ('INDIVIDUAL', 'HOM', 'Home'),
           ('ORGANIZATION', 'ROA', 'Registered office address'),
           ('INDIVIDUAL', 'COM', 'Communication Address'),
           ('ORGANIZATION', 'COM', 'Communication Address')
), pairs AS (
    SELECT customer_id, address_type_code, address_type,
           CASE address_type_code
               WHEN 'HOM' THEN street_address_1
               WHEN 'ROA' THEN address_line_1_text
               WHEN 'COM' THEN mailing_address_1
           END AS line,
           strftime(COLUMNS('_ts$|_date$'), '%Y-%m-%d %H:%M:%S')
    FROM party_versions
    JOIN party_addresses ON customer_id = party_entity_number
    LEFT JOIN types ON party = upper(customer_type_desc)
), entries AS (
    SELECT customer_id, line, row_number() OVER w AS entry_no,
           {
               'address_type_code': address_type_code, 'address_type': address_type,
               'address_line_1_text': line,
               'record_start_ts': record_start_ts, 'record_end_ts': record_end_ts,
               'address_start_date': address_start_date, 'address_end_date': address_end_date
           } AS entry
    FROM pairs
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY record_start_ts NULLS FIRST, address_type_code NULLS FIRST, line NULLS FIRST,
                 record_end_ts NULLS FIRST, address_start_date NULLS FIRST,
                 address_end_date NULLS FIRST
    )
)
SELECT customer_id,
       coalesce(list(entry ORDER BY entry_no) FILTER (line IS NOT NULL), []) AS address_history
FROM entries
GROUP BY customer_id
