WITH sides(customer_id, address_side, fields, started, ended) AS (
    SELECT customer_id, 'street', list_value(*COLUMNS('^street_')), record_start_ts, record_end_ts
    FROM party_versions
    UNION ALL
    SELECT customer_id, 'mailing', list_value(*COLUMNS('^mailing_')), record_start_ts, record_end_ts
    FROM party_versions
), compared AS (
    SELECT *, lag(fields) OVER (
        PARTITION BY customer_id, address_side
        ORDER BY started NULLS FIRST, ended NULLS FIRST,
                 list_transform(fields, lambda field: coalesce('+' || field, ''))
    ) AS previous
    FROM sides
)
SELECT customer_id, address_side, fields[1] AS address1, fields[2] AS address2, fields[3] AS area,
       fields[4] AS state_code, fields[5] AS state_name, fields[6] AS pincode,
       fields[7] AS country_code, fields[8] AS country_name,
       strftime(started, '%Y-%m-%d %H:%M:%S') AS record_start_ts,
       strftime(ended, '%Y-%m-%d %H:%M:%S') AS record_end_ts
FROM compared
WHERE list_bool_or(list_transform(range(1, 9), lambda n: fields[n] <> previous[n]))
