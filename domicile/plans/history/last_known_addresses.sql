WITH starts AS (
    SELECT customer_id, record_start_ts,
           max(street_address_1) FILTER (trim(street_address_1, ' ') <> '') AS street_line,
           max(mailing_address_1) FILTER (trim(mailing_address_1, ' ') <> '') AS mailing_line
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL
    GROUP BY ALL
)
SELECT starts.customer_id, starts.record_start_ts,
       street.street_line, street.record_start_ts AS street_seen_ts,
       mailing.mailing_line, mailing.record_start_ts AS mailing_seen_ts
FROM starts
ASOF LEFT JOIN (FROM starts WHERE street_line IS NOT NULL) AS street
    ON starts.customer_id = street.customer_id
    AND starts.record_start_ts >= street.record_start_ts
ASOF LEFT JOIN (FROM starts WHERE mailing_line IS NOT NULL) AS mailing
    ON starts.customer_id = mailing.customer_id
    AND starts.record_start_ts >= mailing.record_start_ts
