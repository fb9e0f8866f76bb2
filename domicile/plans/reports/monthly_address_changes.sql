WITH types(party, address_type_code, address_type) AS (
    VALUES ('INDIVIDUAL', 'HOM', 'Home'),
           ('ORGANIZATION', 'ROA', 'Registered office address'),
           ('INDIVIDUAL', 'COM', 'Communication Address'),
           ('ORGANIZATION', 'COM', 'Communication Address')
), typed AS (
    SELECT *, if(address_type_code = 'COM', mailing_address_1, street_address_1) AS line
    FROM party_versions JOIN types ON party = upper(customer_type_desc)
    WHERE line IS NOT NULL
), changes AS (
    SELECT customer_id, date_trunc('month', record_start_ts)::DATE AS month_start, address_type_code
    FROM typed
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id, address_type_code ORDER BY record_start_ts, line)
    QUALIFY line <> lag(line) OVER w
)
SELECT month_start, address_type_code,
       count(*) AS change_count, count(DISTINCT customer_id) AS customer_count
FROM (FROM changes UNION ALL SELECT customer_id, month_start, 'ALL' FROM changes)
GROUP BY ALL
