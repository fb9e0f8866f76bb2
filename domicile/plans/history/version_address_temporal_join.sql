WITH versions AS (
    SELECT *, coalesce(record_end_ts, TIMESTAMP '5999-01-01') AS version_end
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts < version_end
), register AS (
    SELECT *, coalesce(address_end_date, TIMESTAMP '5999-01-01') AS register_end
    FROM party_addresses
    WHERE address_start_date < register_end
), pairs AS (
    SELECT customer_id, record_start_ts, street_address_1, address_line_1_text AS register_line,
           if(record_start_ts > address_start_date, record_start_ts, address_start_date) AS since,
           if(version_end < register_end, version_end, register_end) AS until
    FROM versions LEFT JOIN register
        ON customer_id = party_entity_number
        AND record_start_ts < register_end AND address_start_date < version_end
)
SELECT * EXCLUDE (since, until),
       strftime(since, '%Y-%m-%d %H:%M:%S') AS valid_from,
       strftime(until, '%Y-%m-%d %H:%M:%S') AS valid_to
FROM pairs
