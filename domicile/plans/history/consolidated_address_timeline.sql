WITH given(customer_id, place, source, address_line, postal_code, country_code, started, ended) AS (
    SELECT customer_id, 1, 'versions', street_address_1, street_postal_code, street_country_code,
           record_start_ts, record_end_ts
    FROM party_versions
    UNION ALL
    SELECT party_entity_number, 2, 'register', address_line_1_text, postal_code, country_code,
           address_start_date, address_end_date
    FROM party_addresses
    UNION ALL
    SELECT lpad(customer_id::TEXT, greatest(length(customer_id::TEXT), 12)::INT, '0'), 3, 'periods',
           address1, pincode, country_code,
           try_cast(address_start_date AS DATE), try_cast(address_end_date AS DATE) + 1
    FROM address_periods
    WHERE strftime(try_cast(address_start_date AS DATE), '%Y-%m-%d') = address_start_date
        AND address_start_date >= '0001'
        AND (address_end_date IS NULL
             OR strftime(try_cast(address_end_date AS DATE), '%Y-%m-%d') = address_end_date)
), claims AS (
    SELECT *, date_trunc('second', started) AS since,
           least(date_trunc('second', ended), TIMESTAMP '5999-01-01') AS until
    FROM given
    WHERE customer_id IS NOT NULL AND trim(address_line, ' ') <> '' AND since < until
), moments AS (
    SELECT customer_id, moment, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS next
    FROM (SELECT DISTINCT customer_id, unnest([since, until]) AS moment FROM claims)
), winners AS (
    SELECT customer_id, moment, next, source, address_line, postal_code, country_code,
           [source, address_line, postal_code, country_code] AS address
    FROM moments JOIN claims USING (customer_id)
    WHERE since <= moment AND moment < until
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, moment
        ORDER BY place, since DESC, address_line DESC,
                 postal_code DESC NULLS LAST, country_code DESC NULLS LAST
    ) = 1
), marked AS (
    SELECT *, lag(next) OVER earlier IS DISTINCT FROM moment
              OR lag(address) OVER earlier IS DISTINCT FROM address AS begins
    FROM winners
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY moment)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY moment) AS stretch FROM marked
)
SELECT customer_id, strftime(min(moment), '%Y-%m-%d %H:%M:%S') AS valid_from,
       strftime(max(next), '%Y-%m-%d %H:%M:%S') AS valid_to,
       source, address_line, postal_code, country_code
FROM numbered
GROUP BY customer_id, stretch, source, address_line, postal_code, country_code
