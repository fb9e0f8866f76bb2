SELECT customer_id, row_number() OVER w AS version_no, record_start_ts,
       lag(street_address_1) OVER w AS prev_street_address_1,
       lag(mailing_address_1) OVER w AS prev_mailing_address_1
FROM party_versions
WHERE customer_id IS NOT NULL
WINDOW w AS (
    PARTITION BY customer_id
    ORDER BY record_start_ts NULLS FIRST, record_end_ts NULLS FIRST, street_address_1 NULLS FIRST,
             street_address_2 NULLS FIRST, mailing_address_1 NULLS FIRST,
             mailing_address_2 NULLS FIRST
)
QUALIFY record_end_ts <> TIMESTAMP '5999-01-01' AND (
    street_address_1 <> lag(street_address_1) OVER w
    OR street_address_2 <> lag(street_address_2) OVER w
    OR mailing_address_1 <> lag(mailing_address_1) OVER w
    OR mailing_address_2 <> lag(mailing_address_2) OVER w
)
