SELECT customer_id, address_kind, notice_id, effective_ts, address_line, postal_code, country_code,
       address_line IS NULL AS withdrawn
FROM address_notices
WHERE customer_id IS NOT NULL AND effective_ts IS NOT NULL
    AND address_kind IN ('street_address', 'mail_address')
QUALIFY row_number() OVER (
    PARTITION BY customer_id, address_kind
    ORDER BY effective_ts DESC, notice_id DESC
) = 1
