WITH split_lines AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){13}') AS well_formed,
           [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM address_csv_lines
    WHERE line_no > 1
), checked AS (
    SELECT file_name, line_no,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN fields[1] IS NULL THEN 'no_key'
                WHEN fields[12] IS NULL THEN 'bad_date'
                WHEN fields[12] IS DISTINCT FROM
                     strftime(try_cast(fields[12] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    THEN 'bad_date'
                WHEN fields[13] IS DISTINCT FROM
                     strftime(try_cast(fields[13] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    THEN 'bad_date'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS record
    FROM split_lines
), records AS (
    SELECT file_name, line_no, status,
           record[1] AS party_entity_number, record[2] AS address_line_1_text,
           record[3] AS address_line2_text, record[4] AS city_name, record[5] AS state_code,
           record[6] AS state_name, record[7] AS postal_code,
           record[8] AS org_country_of_business_code, record[9] AS org_country_of_business_name,
           record[10] AS country_code, record[11] AS country_name,
           record[12] AS address_start_date, record[13] AS address_end_date
    FROM checked
)
SELECT * FROM records
