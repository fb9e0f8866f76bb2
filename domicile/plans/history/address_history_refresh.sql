WITH entries AS (
    SELECT DISTINCT customer_id, record_start_ts, record_end_ts, street_address_1, mailing_address_1
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_end_ts <> TIMESTAMP '5999-01-01'
)
SELECT customer_id,
       count(*) FILTER (record_end_ts < TIMESTAMP '2024-07-01') AS entries_before,
       count(*) FILTER (record_end_ts >= TIMESTAMP '2024-07-01') AS entries_added,
       max(record_end_ts) AS last_end_ts,
       first(
           street_address_1 ORDER BY record_end_ts DESC, record_start_ts DESC, street_address_1 DESC
       ) AS last_street,
       CASE WHEN entries_before = 0 THEN 'inserted'
            WHEN entries_added = 0 THEN 'kept'
            ELSE 'updated' END AS action
FROM entries
GROUP BY customer_id
