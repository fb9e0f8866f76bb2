WITH register AS (
    SELECT * REPLACE (
        strftime(address_start_date, '%Y-%m-%d %H:%M:%S') AS address_start_date,
        strftime(address_end_date, '%Y-%m-%d %H:%M:%S') AS address_end_date
    )
    FROM party_addresses
), prefixed AS (
    SELECT COLUMNS('(.*)') AS "addr_\1" FROM register
)
SELECT * EXCLUDE (addr_party_entity_number) REPLACE (
    strftime(record_start_ts, '%Y-%m-%d %H:%M:%S') AS record_start_ts,
    strftime(record_end_ts, '%Y-%m-%d %H:%M:%S') AS record_end_ts
)
FROM party_versions JOIN prefixed ON customer_id = addr_party_entity_number
