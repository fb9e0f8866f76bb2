WITH open_versions AS (
    SELECT *
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_end_ts = TIMESTAMP '5999-01-01'
), mentions AS (
    SELECT customer_id, 'street' AS role, street_country_code AS code FROM open_versions
    UNION ALL
    SELECT customer_id, 'mailing', mailing_country_code FROM open_versions
    UNION ALL
    SELECT customer_id, 'residence', residence_country_code FROM open_versions
    UNION ALL
    SELECT party_entity_number, 'business', org_country_of_business_code
    FROM party_addresses SEMI JOIN open_versions ON customer_id = party_entity_number
    WHERE address_end_date IS NULL OR address_end_date = TIMESTAMP '5999-01-01'
)
SELECT customer_id, trim(upper(code), ' ') AS country_code,
       count(*) OVER (PARTITION BY customer_id) AS country_count,
       bool_or(role = 'street') AS in_street, bool_or(role = 'mailing') AS in_mailing,
       bool_or(role = 'residence') AS in_residence, bool_or(role = 'business') AS in_business
FROM mentions
WHERE country_code <> ''
GROUP BY customer_id, country_code
QUALIFY country_count > 1
