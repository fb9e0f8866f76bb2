WITH versions AS (
    SELECT DISTINCT customer_id, record_start_ts, record_end_ts, street_address_1, mailing_address_1
    FROM party_versions
    WHERE customer_id IS NOT NULL
), entries AS (
    SELECT customer_id, row_number() OVER w AS entry_no,
           {
               'record_start_ts': strftime(record_start_ts, '%Y-%m-%d %H:%M:%S'),
               'record_end_ts': strftime(record_end_ts, '%Y-%m-%d %H:%M:%S'),
               'street_address_1': street_address_1, 'mailing_address_1': mailing_address_1
           } AS entry
    FROM versions
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY record_start_ts NULLS FIRST, record_end_ts NULLS FIRST,
                 street_address_1 NULLS FIRST, mailing_address_1 NULLS FIRST
    )
), pages AS (
    SELECT customer_id, (entry_no - 1) // 500 + 1 AS page_no,
           count(*) OVER (PARTITION BY customer_id) AS page_count,
           list(entry ORDER BY entry_no) AS address_history
    FROM entries
    GROUP BY customer_id, page_no
)
SELECT customer_id, page_no, page_count, len(address_history) AS entry_count,
       to_json(pages)::VARCHAR AS message
FROM pages
