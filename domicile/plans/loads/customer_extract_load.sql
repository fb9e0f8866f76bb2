WITH counted AS (
    SELECT *, count(*) AS copies
    FROM (SELECT nullif(COLUMNS(*), '') FROM customer_extract)
    GROUP BY ALL
)
SELECT party_number AS customer_id, customer_type_desc,
       street_address_1, street_address_2, mailing_address_1, mailing_address_2,
       CASE WHEN regexp_full_match(change_begin_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(change_begin_date AS DATE) END AS begin_date,
       CASE WHEN regexp_full_match(change_end_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(change_end_date AS DATE) END AS end_date,
       coalesce(record_end_ts = '5999-01-01 00:00:00', false) AS is_open,
       copies,
       CASE WHEN party_number IS NULL THEN 'no_key'
            WHEN begin_date IS NULL THEN 'bad_begin'
            WHEN change_end_date IS NOT NULL AND end_date IS NULL THEN 'bad_end'
            WHEN record_end_ts IS DISTINCT FROM
                 strftime(try_cast(record_end_ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') THEN 'bad_end'
            WHEN end_date < begin_date THEN 'reversed'
            ELSE 'ok' END AS status
FROM counted
