WITH latest AS (
    SELECT * FROM alerts QUALIFY scn = max(scn) OVER (PARTITION BY alert_id)
), history AS (
    SELECT 'party_versions' AS table_name, customer_id, record_end_ts AS ended FROM party_versions
    UNION ALL
    SELECT 'party_addresses', party_entity_number, address_end_date FROM party_addresses
), counted AS (
    SELECT table_name, customer_id, count(*) AS all_rows,
           count(*) FILTER (ended < TIMESTAMP '2020-01-01') AS expired_rows,
           EXISTS (
               FROM latest
               WHERE latest.customer_id = history.customer_id
                   AND alert_status IS DISTINCT FROM 'DISMISSED'
           ) AS held
    FROM history
    GROUP BY table_name, customer_id
)
SELECT table_name, customer_id, held, expired_rows,
       CASE WHEN held THEN 0 ELSE expired_rows END AS deleted_rows,
       all_rows - deleted_rows AS remaining_rows
FROM counted
WHERE expired_rows > 0
