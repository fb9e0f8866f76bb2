WITH coded AS (
    SELECT * REPLACE (upper(country_code) AS country_code) FROM party_addresses
), usual AS (
    SELECT country_code, state_code, state_name AS new_state_name
    FROM coded
    WHERE state_name IS NOT NULL
    GROUP BY country_code, state_code, state_name
    QUALIFY row_number() OVER (
        PARTITION BY country_code, state_code ORDER BY count(*) DESC, state_name
    ) = 1
)
SELECT party_entity_number, address_start_date, country_code, state_code,
       state_name AS old_state_name, new_state_name
FROM coded JOIN usual USING (country_code, state_code)
WHERE state_name IS DISTINCT FROM new_state_name
