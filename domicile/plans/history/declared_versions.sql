SELECT * REPLACE (
    strftime(record_start_ts, '%Y-%m-%d %H:%M:%S') AS record_start_ts,
    strftime(record_end_ts, '%Y-%m-%d %H:%M:%S') AS record_end_ts
)
FROM party_versions
