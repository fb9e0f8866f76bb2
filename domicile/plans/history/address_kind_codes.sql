SELECT notice_id, party_name, party_type, address_kind,
       CASE upper(party_type) || '/' || address_kind
           WHEN 'INDIVIDUAL/street_address' THEN 'HOM'
           WHEN 'ORGANIZATION/street_address' THEN 'ROA'
           WHEN 'INDIVIDUAL/mail_address' THEN 'COM'
           WHEN 'ORGANIZATION/mail_address' THEN 'COM'
       END AS address_type_code
FROM address_notices
