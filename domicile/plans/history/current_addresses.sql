WITH latest AS (
    SELECT *
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_end_ts = TIMESTAMP '5999-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY record_start_ts DESC, customer_type_desc DESC, street_address_1 DESC,
                 street_address_2 DESC, street_city_name DESC, street_state_code DESC,
                 street_state_name DESC, street_postal_code DESC, street_country_code DESC,
                 street_country_name DESC, mailing_address_1 DESC, mailing_address_2 DESC,
                 mailing_city_name DESC, mailing_state_code DESC, mailing_state_name DESC,
                 mailing_postal_code DESC, mailing_country_code DESC, mailing_country_name DESC,
                 residence_country_code DESC, residence_country_name DESC
    ) = 1
), types(party, address_type_code, address_type) AS (
    VALUES ('INDIVIDUAL', 'HOM', 'Home'),
           ('ORGANIZATION', 'ROA', 'Registered office address'),
           ('INDIVIDUAL', 'COM', 'Communication Address'),
           ('ORGANIZATION', 'COM', 'Communication Address')
), typed AS (
    SELECT *, if(address_type_code = 'COM', mailing_address_1, street_address_1) AS line
    FROM latest JOIN types ON party = upper(customer_type_desc)
    WHERE line IS NOT NULL
)
SELECT customer_id, address_type_code, address_type, line AS address_1,
       if(address_type_code = 'COM', mailing_address_2, street_address_2) AS address_2,
       if(address_type_code = 'COM', mailing_city_name, street_city_name) AS city_name,
       if(address_type_code = 'COM', mailing_state_code, street_state_code) AS state_code,
       if(address_type_code = 'COM', mailing_postal_code, street_postal_code) AS postal_code,
       if(address_type_code = 'COM', mailing_country_code, street_country_code) AS country_code,
       record_start_ts
FROM typed
