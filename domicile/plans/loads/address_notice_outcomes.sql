WITH notices AS (
    SELECT DISTINCT *, (
        SELECT max(record_start_ts)
        FROM party_versions
        WHERE party_versions.customer_id = address_notices.customer_id
            AND record_end_ts = TIMESTAMP '5999-01-01'
    ) AS base_start
    FROM address_notices
)
SELECT * EXCLUDE (base_start),
       CASE WHEN base_start IS NULL THEN 'no_open_version'
            WHEN coalesce(address_kind, '') NOT IN ('street_address', 'mail_address')
                THEN 'unknown_kind'
            WHEN effective_ts IS NULL THEN 'no_effective_time'
            WHEN effective_ts > base_start THEN 'applied'
            ELSE 'superseded' END AS outcome
FROM notices
