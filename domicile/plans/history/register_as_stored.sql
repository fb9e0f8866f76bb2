SELECT * REPLACE (
    strftime(address_start_date, '%Y-%m-%d %H:%M:%S') AS address_start_date,
    strftime(address_end_date, '%Y-%m-%d %H:%M:%S') AS address_end_date
)
FROM party_addresses
