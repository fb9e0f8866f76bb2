WITH survivors AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, record_start_ts) AS source_rows
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, record_start_ts
        ORDER BY record_end_ts DESC, street_address_1 DESC, mailing_address_1 DESC
    ) = 1
), chained AS (
    SELECT *, coalesce(
        lead(record_start_ts) OVER (PARTITION BY customer_id ORDER BY record_start_ts),
        if(record_end_ts > record_start_ts, record_end_ts, TIMESTAMP '5999-01-01')
    ) AS until
    FROM survivors
)
SELECT customer_id, record_start_ts, street_address_1, mailing_address_1,
       strftime(record_end_ts, '%Y-%m-%d %H:%M:%S') AS old_end,
       strftime(until, '%Y-%m-%d %H:%M:%S') AS new_end,
       source_rows, until IS DISTINCT FROM record_end_ts AS repaired
FROM chained
