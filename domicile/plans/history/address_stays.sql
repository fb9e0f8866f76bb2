WITH marked AS (
    SELECT *, row_number() OVER w AS version_no,
           version_no = 1
           OR street_address_1 IS DISTINCT FROM lag(street_address_1) OVER w
           OR street_postal_code IS DISTINCT FROM lag(street_postal_code) OVER w AS arrives
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY record_start_ts NULLS FIRST, record_end_ts NULLS FIRST,
                 street_address_1 NULLS FIRST, street_postal_code NULLS FIRST
    )
), numbered AS (
    SELECT *, count_if(arrives) OVER (PARTITION BY customer_id ORDER BY version_no) AS stay
    FROM marked
)
SELECT customer_id, stay::BIGINT AS stay_no, street_address_1, street_postal_code,
       min(record_start_ts) AS stay_start,
       nullif(last(record_end_ts ORDER BY version_no), TIMESTAMP '5999-01-01') AS stay_end,
       count(*) AS version_count
FROM numbered
GROUP BY ALL
