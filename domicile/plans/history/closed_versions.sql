SELECT * FROM party_versions WHERE record_end_ts <> TIMESTAMP '5999-01-01'
