WITH rules(party_type, address_kind, address_type_code) AS (
    VALUES ('INDIVIDUAL', 'street_address', 'HOM'),
           ('INDIVIDUAL', 'mail_address', 'COM'),
           ('ORGANIZATION', 'street_address', 'ROA'),
           ('ORGANIZATION', 'mail_address', 'COM')
)
SELECT rules.*, count(notice_id) AS notice_rows
FROM rules LEFT JOIN address_notices AS notices
    ON rules.party_type = upper(notices.party_type) AND rules.address_kind = notices.address_kind
GROUP BY ALL
