WITH classified AS (
    SELECT *, upper(customer_type_desc) AS party,
           CASE
               WHEN party = 'INDIVIDUAL' AND street_address_1 IS NOT NULL THEN 'HOM'
               WHEN party = 'ORGANIZATION' AND street_address_1 IS NOT NULL THEN 'ROA'
               WHEN party IN ('INDIVIDUAL', 'ORGANIZATION')
                    AND mailing_address_1 IS NOT NULL THEN 'COM'
               ELSE 'UNKNOWN'
           END AS address_type_code,
           CASE address_type_code
               WHEN 'HOM' THEN 'Home'
               WHEN 'ROA' THEN 'Registered office address'
               WHEN 'COM' THEN 'Communication Address'
               ELSE 'UNKNOWN'
           END AS address_type,
           CASE WHEN address_type_code IN ('HOM', 'ROA') THEN street_address_1
                WHEN address_type_code = 'COM' THEN mailing_address_1 END AS line
    FROM party_versions
)
SELECT customer_id, record_start_ts, customer_type_desc,
       address_type_code, address_type, line AS address_line_1_text
FROM classified
