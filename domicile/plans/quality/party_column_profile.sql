WITH cells AS (
    SELECT 'party_versions' AS table_name, column_name, value, true AS present
    FROM party_versions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (record_start_ts, record_end_ts)))
    )
    UNION ALL
    SELECT 'party_addresses', column_name, value, true
    FROM party_addresses UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (address_start_date, address_end_date)))
    )
), text_columns AS (
    SELECT 'party_versions' AS table_name, column_name, column_type FROM (DESCRIBE party_versions)
    UNION ALL
    SELECT 'party_addresses', column_name, column_type FROM (DESCRIBE party_addresses)
)
SELECT table_name, column_name,
       count(present) AS row_count,
       count(present) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(*) FILTER (regexp_matches(value, '^ +[^ ]|[^ ] +$')) AS padded_count,
       count(*) FILTER (regexp_matches(value, '[^[:ascii:]]')) AS non_ascii_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value)) AS max_length
FROM text_columns LEFT JOIN cells USING (table_name, column_name)
WHERE column_type = 'VARCHAR'
GROUP BY ALL
